SELECT * FROM (
  SELECT * FROM valid_rain
  UNION ALL
  SELECT region_id, obs_date, rainfall_mm, received_at FROM rain_records WHERE obs_date IS NOT NULL)
QUALIFY row_number() OVER (
  PARTITION BY region_id, obs_date ORDER BY received_at DESC, rainfall_mm DESC NULLS LAST) = 1
