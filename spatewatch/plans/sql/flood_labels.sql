SELECT region_id, obs_date, rain7d, threshold,
  CASE WHEN rain7d >= threshold THEN 1 WHEN threshold IS NOT NULL THEN 0 END AS flooded
FROM all_year_sums
LEFT JOIN (
  SELECT region_id, quantile_cont(rain7d, 0.9::DOUBLE) AS threshold
  FROM all_year_sums
  WHERE year(obs_date) BETWEEN 2019 AND 2023
  GROUP BY ALL) USING (region_id)
