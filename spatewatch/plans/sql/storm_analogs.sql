-- Compares every point of each scored storm with every point of all earlier ones.
WITH located AS (
  SELECT DISTINCT sid, radians(lat) AS lat, radians(lon) AS lon,
    min(iso_time) OVER storm AS first_time, max(iso_time) OVER storm AS last_time,
    max(wind) OVER storm AS peak_wind
  FROM storm_points
  WHERE sid IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon IS NOT NULL
  WINDOW storm AS (PARTITION BY sid)
),
gaps AS (
  SELECT a.sid, b.sid AS analog_sid, b.peak_wind, (a.lat, a.lon) AS own, (b.lat, b.lon) AS other,
    2 * 6371 * asin(least(1, sqrt(
      sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2)))
      AS km
  FROM located AS a
  JOIN located AS b ON b.last_time < a.first_time
  WHERE year(a.first_time) = 2024
),
distances AS (
  SELECT sid, analog_sid, peak_wind, max(nearest) AS distance_km
  FROM (
    SELECT sid, analog_sid, peak_wind, min(km) AS nearest
    FROM gaps
    GROUP BY sid, analog_sid, peak_wind, GROUPING SETS (own, other))
  GROUP BY ALL
)
SELECT sid,
  row_number() OVER (PARTITION BY sid ORDER BY round(distance_km * 1000), analog_sid)::INT AS place,
  analog_sid, distance_km, peak_wind
FROM distances
WHERE distance_km <= 500
QUALIFY place <= 5
