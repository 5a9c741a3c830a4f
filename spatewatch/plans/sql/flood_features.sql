SELECT *, dayofyear(obs_date)::INT AS doy, month(obs_date)::INT AS month FROM all_year_sums
