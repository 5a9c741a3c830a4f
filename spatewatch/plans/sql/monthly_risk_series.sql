SELECT region_id, date_trunc('month', obs_date)::DATE AS month_start, hazard,
  avg(probability) AS probability
FROM hazard_scores
GROUP BY ALL
