SELECT region_id, obs_time, avg(rainfall_mm) AS plain_mm,
  sum(rainfall_mm * cos(radians(lat))) / sum(cos(radians(lat))) FILTER (rainfall_mm IS NOT NULL)
    AS weighted_mm
FROM region_cells
GROUP BY ALL
