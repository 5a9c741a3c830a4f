SELECT region_id, obs_time, avg(rainfall_mm) FILTER (wins) AS rainfall_mm,
  count(rainfall_mm) FILTER (wins) AS n_values,
  CASE WHEN bool_and(is_old) THEN 'kept' WHEN bool_or(is_old) THEN 'updated' ELSE 'inserted' END
    AS outcome
FROM (
  SELECT *, received_at < TIMESTAMP '2024-08-01' AS is_old,
    row_number() OVER (
      PARTITION BY region_id, grid_id, obs_time, lat, lon
      ORDER BY received_at DESC, rainfall_mm DESC NULLS LAST) = 1 AS wins
  FROM region_cells)
GROUP BY region_id, obs_time
