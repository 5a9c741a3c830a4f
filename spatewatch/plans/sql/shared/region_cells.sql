-- Each cell row once for every rain box that holds it.
SELECT region_id, cell.*
FROM finite_cells AS cell
JOIN watch_regions ON lat BETWEEN lat_min AND lat_max AND lon BETWEEN lon_min AND lon_max
