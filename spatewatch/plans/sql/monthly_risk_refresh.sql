SELECT region_id, date_trunc('month', obs_date)::DATE AS month_start, count(*) AS n_days,
  coalesce(sum(rainfall_mm), 0) AS rainfall_mm, avg(flood_prob) AS flood_prob,
  avg(cyclone_prob) AS cyclone_prob, sum(cyclone_flag)::BIGINT AS cyclone_days,
  max(issued_at) AS issued_at
FROM (
  SELECT * FROM finite_scores
  QUALIFY row_number() OVER (
    PARTITION BY region_id, obs_date
    ORDER BY issued_at DESC, flood_prob DESC NULLS LAST, cyclone_prob DESC NULLS LAST,
      rainfall_mm DESC NULLS LAST, cyclone_flag DESC) = 1)
GROUP BY ALL
