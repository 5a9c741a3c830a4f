-- Archive lines with a valid time, typed; unreadable numbers are null.
SELECT * FROM (
  SELECT nullif(trim(sid, ' '), '') AS sid,
    CASE WHEN regexp_full_match(iso_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
      AND iso_time >= '0001' THEN try_cast(iso_time AS TIMESTAMP) END AS iso_time,
    CASE WHEN regexp_full_match(lat, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
      AND isfinite(try_cast(lat AS DOUBLE)) THEN try_cast(lat AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(lon, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
      AND isfinite(try_cast(lon AS DOUBLE)) THEN try_cast(lon AS DOUBLE) END AS lon,
    CASE WHEN regexp_full_match(wmo_wind, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
      AND isfinite(try_cast(wmo_wind AS DOUBLE)) THEN try_cast(wmo_wind AS DOUBLE) END AS wind,
    CASE WHEN regexp_full_match(wmo_pres, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
      AND isfinite(try_cast(wmo_pres AS DOUBLE)) THEN try_cast(wmo_pres AS DOUBLE) END AS pressure,
    nullif(trim(basin, ' '), '') AS basin, track_type, received_at
  FROM storm_tracks)
WHERE iso_time IS NOT NULL
