SELECT * REPLACE (CASE WHEN isfinite(rainfall_mm) THEN rainfall_mm END AS rainfall_mm)
FROM rain_cells
