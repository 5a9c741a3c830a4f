SELECT region_id,
  row_number() OVER (PARTITION BY region_id ORDER BY obs_date, rainfall_mm NULLS LAST)::INT
    AS row_no,
  obs_date, rainfall_mm
FROM valid_rain
QUALIFY row_no <= 5
