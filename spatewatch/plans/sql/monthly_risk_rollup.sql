SELECT region_id, date_trunc('month', obs_date)::DATE AS month_start,
  coalesce(sum(rainfall_mm), 0) AS rainfall_mm, avg(flood_prob) AS flood_prob,
  avg(cyclone_prob) AS cyclone_prob, sum(cyclone_flag)::BIGINT AS cyclone_days
FROM finite_scores
GROUP BY ALL
