SELECT region_id, year(obs_date)::INT AS year, count(*) AS n_rows, count(rainfall_mm) AS n_values,
  sum(rainfall_mm) AS total_mm, max(rainfall_mm) AS max_mm,
  min(obs_date) AS first_date, max(obs_date) AS last_date
FROM valid_rain
GROUP BY ALL
