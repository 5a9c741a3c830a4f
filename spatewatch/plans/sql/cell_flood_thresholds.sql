WITH winners AS (
  SELECT * FROM finite_cells
  QUALIFY row_number() OVER (
    PARTITION BY grid_id, lat, lon, obs_time
    ORDER BY received_at DESC, rainfall_mm DESC NULLS LAST) = 1),
weeks AS (
  SELECT grid_id, lat, lon, list_sum(list(rainfall_mm) OVER (
    PARTITION BY grid_id, lat, lon ORDER BY obs_time ROWS 6 PRECEDING)) AS rain7d
  FROM winners),
limits AS (
  SELECT grid_id, lat, lon, quantile_cont(rain7d, 0.9::DOUBLE) AS threshold FROM weeks GROUP BY ALL)
SELECT grid_id, lat, lon, count(*) AS n_steps, threshold, max(rain7d) AS peak_rain7d,
  count(*) FILTER (rain7d >= threshold) AS flood_days
FROM weeks
JOIN limits USING (grid_id, lat, lon)
GROUP BY ALL
