SELECT region_id, count(*) AS n_rows, count(rain7d) AS n_values, threshold,
  count(*) FILTER (rain7d >= threshold) AS flood_days
FROM training_sums
JOIN training_thresholds USING (region_id)
GROUP BY ALL
