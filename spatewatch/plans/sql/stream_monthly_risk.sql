SELECT region_id, date_trunc('month', obs_date)::DATE AS month_start, hazard,
  count(probability) AS n_scores, avg(probability) AS mean_prob, max(probability) AS peak_prob,
  count(*) FILTER (probability > 0.7) AS n_high
FROM hazard_scores
GROUP BY ALL
