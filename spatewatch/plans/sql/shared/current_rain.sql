-- One row per region and day: the last received, then the wettest.
SELECT * FROM valid_rain
QUALIFY row_number() OVER (
  PARTITION BY region_id, obs_date ORDER BY received_at DESC, rainfall_mm DESC NULLS LAST) = 1
