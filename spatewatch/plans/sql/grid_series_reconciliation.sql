WITH from_grid AS (
  SELECT region_id, obs_time::DATE AS obs_date, avg(rainfall_mm) AS grid
  FROM region_cells
  WHERE year(obs_time) = 2024 AND rainfall_mm IS NOT NULL
  GROUP BY ALL),
from_series AS (
  SELECT region_id, obs_date, avg(rainfall_mm) AS series
  FROM valid_rain
  WHERE year(obs_date) = 2024 AND rainfall_mm IS NOT NULL
  GROUP BY ALL)
SELECT region_id, count(grid - series) AS both_days,
  count(*) FILTER (series IS NULL) AS grid_only_days,
  count(*) FILTER (grid IS NULL) AS series_only_days,
  sum(grid) FILTER (series IS NOT NULL) AS grid_mm,
  sum(series) FILTER (grid IS NOT NULL) AS series_mm,
  avg(abs(grid - series)) AS mean_abs_diff, max(abs(grid - series)) AS max_abs_diff
FROM from_grid
FULL JOIN from_series USING (region_id, obs_date)
GROUP BY ALL
