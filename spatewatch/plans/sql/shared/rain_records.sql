-- The data records of the rainfall files; an invalid date or value is null.
SELECT file_id, region_id,
    CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') AND day >= '0001'
      THEN try_cast(day AS DATE) END AS obs_date,
    CASE WHEN regexp_full_match(amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
      AND isfinite(try_cast(amount AS DOUBLE)) THEN try_cast(amount AS DOUBLE) END AS rainfall_mm,
    received_at
FROM (
  SELECT *, fields[date_at] AS day, fields[amount_at] AS amount
  FROM (
    SELECT file_id, region_id, received_at, unnest(lines[2:]) AS fields,
      list_position(lines[1], 'Date') AS date_at,
      list_position(lines[1], 'Rainfall_mm') AS amount_at
    FROM split_rain_files))
