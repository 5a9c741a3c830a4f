-- By the rank-sum identity, with tied probabilities sharing their mean rank.
WITH ranked AS (
  SELECT hazard, period, label, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
  FROM (SELECT *, unnest([strftime(obs_date, '%Y-%m'), 'all']) AS period FROM hazard_scores)
  WHERE label IS NOT NULL AND probability IS NOT NULL
  WINDOW rising AS (PARTITION BY hazard, period ORDER BY probability))
SELECT hazard, period, count(*) FILTER (label = 1) AS positives,
  count(*) FILTER (label = 0) AS negatives,
  (sum(mean_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
    AS auc
FROM ranked
GROUP BY hazard, period
