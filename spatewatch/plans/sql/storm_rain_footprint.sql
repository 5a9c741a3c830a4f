SELECT sid, obs_date, count(*) AS n_cells, avg(cell_mm) AS mean_mm, max(cell_mm) AS max_mm
FROM (
  SELECT DISTINCT sid, cell.*
  FROM storm_points AS storm
  JOIN (
    SELECT obs_time::DATE AS obs_date, lat, lon, avg(rainfall_mm) AS cell_mm
    FROM finite_cells
    WHERE rainfall_mm IS NOT NULL
    GROUP BY ALL) AS cell ON obs_date = iso_time::DATE
  WHERE sid IS NOT NULL
    AND pow(sin(radians(cell.lat - storm.lat) / 2), 2)
      + cos(radians(cell.lat)) * cos(radians(storm.lat))
        * pow(sin(radians(cell.lon - storm.lon) / 2), 2) <= pow(sin(100 / 6371 / 2), 2))
GROUP BY ALL
