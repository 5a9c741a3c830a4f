SELECT sid, iso_time, lat, lon, wind, pressure, coalesce(track_type = 'main', false) AS is_main,
  received_at
FROM storm_points
WHERE sid IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY sid, iso_time
  ORDER BY received_at DESC, is_main DESC, wind DESC NULLS LAST, pressure DESC NULLS LAST,
    lat DESC NULLS LAST, lon DESC NULLS LAST) = 1
