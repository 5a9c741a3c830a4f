-- Each point once for every track box that holds it.
SELECT region_id, point.*
FROM storm_points AS point
JOIN watch_regions ON lat BETWEEN lat_min AND lat_max AND lon BETWEEN track_lon_min AND lon_max
