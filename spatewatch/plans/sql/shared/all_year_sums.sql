-- Trailing sums. Summing a list adds in row order, so that equal sums tie exactly.
SELECT region_id, obs_date, rainfall_mm,
  list_sum(list(rainfall_mm) OVER (series ROWS 2 PRECEDING)) AS rain3d,
  list_sum(list(rainfall_mm) OVER (series ROWS 6 PRECEDING)) AS rain7d,
  list_sum(list(rainfall_mm) OVER (series ROWS 9 PRECEDING)) AS rain10d
FROM valid_rain
WINDOW series AS (PARTITION BY region_id ORDER BY obs_date, rainfall_mm NULLS LAST)
