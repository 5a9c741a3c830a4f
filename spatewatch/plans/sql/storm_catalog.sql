WITH legs AS (
  SELECT sid, pow(sin(radians(lat - lag(lat) OVER track) / 2), 2)
    + cos(radians(lat)) * cos(radians(lag(lat) OVER track))
      * pow(sin(radians(lon - lag(lon) OVER track) / 2), 2) AS haversine
  FROM storm_points
  WHERE lat IS NOT NULL AND lon IS NOT NULL
  WINDOW track AS (PARTITION BY sid ORDER BY iso_time, lat, lon)),
lengths AS (
  SELECT sid, sum(2 * 6371 * asin(sqrt(least(greatest(haversine, 0), 1)))) AS km
  FROM legs
  GROUP BY ALL)
SELECT sid, min(iso_time) AS first_time, max(iso_time) AS last_time,
  count(DISTINCT iso_time) AS n_times, max(wind) AS peak_wind, min(pressure) AS min_pressure,
  coalesce(km, 0) AS track_km
FROM storm_points
LEFT JOIN lengths USING (sid)
WHERE sid IS NOT NULL
GROUP BY ALL
