SELECT region_id, month(obs_date)::INT AS month,
  count(rainfall_mm) FILTER (year(obs_date) = 2024) AS n_days,
  avg(rainfall_mm) FILTER (year(obs_date) = 2024) AS mean_mm,
  count(rainfall_mm) FILTER (year(obs_date) BETWEEN 2019 AND 2023) AS normal_days,
  avg(rainfall_mm) FILTER (year(obs_date) BETWEEN 2019 AND 2023) AS normal_mm,
  100 * mean_mm / nullif(normal_mm, 0) AS percent_of_normal
FROM current_rain
GROUP BY region_id, month(obs_date)
HAVING n_days > 0
