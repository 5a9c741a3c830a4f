SELECT region_id, grid_id, obs_time, lat, lon, rainfall_mm
FROM region_cells
WHERE year(obs_time) = 2024
