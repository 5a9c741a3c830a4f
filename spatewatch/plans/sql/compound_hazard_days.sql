SELECT region_id, count(*) FILTER (flooded AND stormy) AS both_days,
  count(*) FILTER (flooded AND NOT stormy) AS flood_only_days,
  count(*) FILTER (stormy AND NOT flooded) AS cyclone_only_days,
  count(*) FILTER (NOT flooded AND NOT stormy) AS calm_days
FROM (
  SELECT region_id, coalesce(rain7d >= threshold, false) AS flooded, n_points IS NOT NULL AS stormy
  FROM training_sums
  JOIN training_thresholds USING (region_id)
  LEFT JOIN region_storm_days USING (region_id, obs_date))
GROUP BY ALL
