SELECT region_id, obs_date, received_at IS NOT NULL AS reported, rainfall_mm,
  sum(rainfall_mm) OVER (series ROWS 2 PRECEDING) AS rain3d,
  sum(rainfall_mm) OVER (series ROWS 6 PRECEDING) AS rain7d,
  sum(rainfall_mm) OVER (series ROWS 9 PRECEDING) AS rain10d,
  count(rainfall_mm) OVER (series ROWS 6 PRECEDING)::INT AS values_7d
FROM (
  SELECT region_id,
    unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
  FROM current_rain
  GROUP BY region_id)
LEFT JOIN current_rain USING (region_id, obs_date)
WINDOW series AS (PARTITION BY region_id ORDER BY obs_date)
