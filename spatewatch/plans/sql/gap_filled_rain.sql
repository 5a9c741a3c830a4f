WITH offered AS (
  SELECT * FROM (
    SELECT region_id, obs_date, rainfall_mm, 'series' AS source FROM current_rain
    UNION ALL
    SELECT region_id, obs_time::DATE, avg(rainfall_mm), 'grid' FROM region_cells GROUP BY ALL)
  WHERE year(obs_date) = 2024
)
SELECT region_id, obs_date, rainfall_mm, coalesce(source, 'missing') AS source
FROM (
  SELECT region_id,
    unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
  FROM offered GROUP BY region_id)
LEFT JOIN (
  SELECT * FROM offered WHERE rainfall_mm IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY region_id, obs_date ORDER BY source = 'grid') = 1)
USING (region_id, obs_date)
