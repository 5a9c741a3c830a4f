WITH marked AS (
  SELECT region_id, iso_time, count(*) AS n_points, max(coalesce(wind, 0)) AS wind,
    coalesce(iso_time > lag(iso_time) OVER (PARTITION BY region_id ORDER BY iso_time)
      + INTERVAL 24 HOURS, true) AS starts
  FROM region_points
  GROUP BY region_id, iso_time)
SELECT region_id, first_time, max(iso_time) AS last_time, sum(n_points)::BIGINT AS n_points,
  max(wind) AS peak_wind
FROM (
  SELECT *,
    max(iso_time) FILTER (starts) OVER (PARTITION BY region_id ORDER BY iso_time) AS first_time
  FROM marked)
GROUP BY ALL
