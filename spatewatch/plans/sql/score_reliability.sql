SELECT hazard, list_max([k FOR k IN range(10) IF probability >= k / 10])::INT AS band,
  count(*) AS n_rows, avg(probability) AS mean_prob, avg(label) AS observed_rate,
  avg(pow(probability - label, 2)) AS squared_error
FROM hazard_scores
WHERE label IS NOT NULL AND probability BETWEEN 0 AND 1
GROUP BY hazard, band
