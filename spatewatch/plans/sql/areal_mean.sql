SELECT region_id, obs_time, avg(rainfall_mm) AS rainfall_mm, count(*) AS n_rows,
  count(rainfall_mm) AS n_values
FROM region_cells
GROUP BY ALL
