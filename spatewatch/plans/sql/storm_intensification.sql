WITH winds AS (
  SELECT sid, iso_time, max(wind) AS wind FROM storm_points WHERE wind IS NOT NULL GROUP BY ALL)
SELECT now.sid, max(now.wind - earlier.wind) AS peak_gain,
  min(now.iso_time) FILTER (now.wind - earlier.wind >= 30) AS first_rapid_time
FROM winds AS now
JOIN winds AS earlier ON earlier.sid = now.sid AND earlier.iso_time = now.iso_time - INTERVAL 1 DAY
GROUP BY ALL
