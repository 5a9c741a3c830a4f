SELECT rain.*, coalesce(wind, 0) AS wind, coalesce(pressure, 1013) AS pressure,
  (n_points IS NOT NULL)::INT AS cyclone_flag
FROM training_sums AS rain
LEFT JOIN region_storm_days USING (region_id, obs_date)
