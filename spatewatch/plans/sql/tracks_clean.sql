SELECT sid, iso_time, lat, lon, coalesce(wind, 0) AS wind, coalesce(pressure, 1013) AS pressure,
  basin
FROM storm_points
