SELECT iso_time::DATE AS obs_date, count(*) AS n_points,
  max(coalesce(wind, 0)) AS wind, max(coalesce(pressure, 1013)) AS pressure,
  min(coalesce(pressure, 1013)) AS min_pressure
FROM storm_points
GROUP BY ALL
