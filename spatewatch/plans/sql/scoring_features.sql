SELECT rain.*, dayofyear(obs_date)::INT AS doy, month(obs_date)::INT AS month,
  coalesce(wind, 0) AS wind, coalesce(pressure, 1013) AS pressure,
  (n_points IS NOT NULL)::INT AS cyclone_flag
FROM scored_year_sums AS rain
LEFT JOIN any_storm_days USING (obs_date)
