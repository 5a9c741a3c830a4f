SELECT region_id, hazard, count(*) AS n_rows, count(label) AS n_labelled,
  count(*) FILTER (label = coalesce(probability >= 0.5, false)::INT) AS n_right,
  n_right / nullif(n_labelled, 0) AS accuracy
FROM hazard_scores
WHERE year(obs_date) = 2024
GROUP BY region_id, hazard
