WITH calls AS (
  SELECT hazard, label, coalesce(probability > 0.5, false)::INT AS predicted
  FROM hazard_scores
  WHERE label IS NOT NULL),
classes AS (
  SELECT hazard, class::VARCHAR AS entry,
    coalesce(avg((label = class)::INT) FILTER (predicted = class), 0) AS "precision",
    coalesce(avg((predicted = class)::INT) FILTER (label = class), 0) AS recall,
    coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
    count(*) FILTER (label = class) AS support
  FROM (SELECT *, unnest(list_distinct([label, predicted])) AS class FROM calls)
  GROUP BY hazard, class)
SELECT * FROM classes
UNION ALL
SELECT hazard, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes
GROUP BY hazard
UNION ALL
SELECT hazard, 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
  weighted_avg(f1, support), sum(support)::BIGINT
FROM classes
GROUP BY hazard
UNION ALL
SELECT hazard, 'accuracy', NULL, NULL, avg((label = predicted)::INT), count(*)
FROM calls
GROUP BY hazard
