SELECT region_id, month(iso_time)::INT AS month, count(DISTINCT year(iso_time)) AS storm_years,
  max(wind) AS peak_wind,
  storm_years / (SELECT year(max(iso_time)) - year(min(iso_time)) + 1 FROM storm_points)
    AS share_of_years
FROM region_points
GROUP BY region_id, month(iso_time)
