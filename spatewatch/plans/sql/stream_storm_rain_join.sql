SELECT region_id, obs_date, rainfall_mm, (n_points IS NOT NULL)::INT AS cyclone_flag,
  coalesce(wind, 0) AS wind, coalesce(pressure, 1013) AS pressure
FROM current_rain
LEFT JOIN region_storm_days USING (region_id, obs_date)
