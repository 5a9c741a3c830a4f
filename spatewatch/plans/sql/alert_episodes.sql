WITH marked AS (
  SELECT *, lag(obs_date) OVER (PARTITION BY region_id, hazard ORDER BY obs_date)
    IS DISTINCT FROM obs_date - 1 AS starts
  FROM peak_scores
  WHERE probability > 0.7)
SELECT region_id, hazard, start_date, max(obs_date) AS end_date, count(*)::INT AS n_days,
  max(probability) AS peak_prob, first(obs_date ORDER BY probability DESC, obs_date) AS peak_date
FROM (
  SELECT *, max(obs_date) FILTER (starts) OVER (PARTITION BY region_id, hazard ORDER BY obs_date)
    AS start_date
  FROM marked)
GROUP BY ALL
