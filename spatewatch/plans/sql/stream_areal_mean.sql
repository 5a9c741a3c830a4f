SELECT region_id, obs_time, count(*) AS n_rows, count(rainfall_mm) AS n_values,
  avg(rainfall_mm) AS rainfall_mm, max(received_at) AS last_received
FROM (SELECT DISTINCT * FROM region_cells)
GROUP BY ALL
