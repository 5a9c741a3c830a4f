SELECT * FROM (
  SELECT file_id, nullif(trim(sid, ' '), '') AS sid,
    CASE WHEN regexp_full_match(iso_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
      AND iso_time >= '0001' THEN try_cast(iso_time AS TIMESTAMP) END AS iso_time,
    CASE WHEN regexp_full_match(lat, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
      AND isfinite(try_cast(lat AS DOUBLE)) THEN try_cast(lat AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(lon, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
      AND isfinite(try_cast(lon AS DOUBLE)) THEN try_cast(lon AS DOUBLE) END AS lon,
    coalesce(
      CASE WHEN regexp_full_match(wind, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
      AND isfinite(try_cast(wind AS DOUBLE)) THEN try_cast(wind AS DOUBLE) END,
      0) AS wind,
    coalesce(
      CASE WHEN regexp_full_match(pressure, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
      AND isfinite(try_cast(pressure AS DOUBLE)) THEN try_cast(pressure AS DOUBLE) END,
      1013) AS pressure,
    nullif(trim(basin, ' '), '') AS basin
  FROM (
    SELECT file_id,
      fields[list_position(names, 'SID')] AS sid,
      fields[list_position(names, 'ISO_TIME')] AS iso_time,
      fields[list_position(names, 'LAT')] AS lat,
      fields[list_position(names, 'LON')] AS lon,
      fields[list_position(names, 'WMO_WIND')] AS wind,
      fields[list_position(names, 'WMO_PRES')] AS pressure,
      fields[list_position(names, 'BASIN')] AS basin
    FROM (
      SELECT file_id, names, unnest(lines[2:]) AS fields FROM track_headers WHERE missing = [])))
WHERE iso_time IS NOT NULL
