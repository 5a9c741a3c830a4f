SELECT region_id, obs_date, rainfall_mm,
  sum(rainfall_mm) OVER (series ROWS 2 PRECEDING) AS rain3d,
  sum(rainfall_mm) OVER (series ROWS 6 PRECEDING) AS rain7d,
  sum(rainfall_mm) OVER (series ROWS 9 PRECEDING) AS rain10d
FROM current_rain
WINDOW series AS (PARTITION BY region_id ORDER BY obs_date)
