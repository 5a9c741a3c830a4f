SELECT hazard, cut_percent, count(*) FILTER (alerts AND label = 1) AS hits,
  count(*) FILTER (alerts AND label = 0) AS false_alarms,
  count(*) FILTER (NOT alerts AND label = 1) AS misses,
  count(*) FILTER (NOT alerts AND label = 0) AS quiet,
  coalesce(hits / nullif(hits + false_alarms, 0), 0) AS "precision",
  coalesce(hits / nullif(hits + misses, 0), 0) AS recall
FROM (
  SELECT hazard, cut_percent, label, coalesce(probability > cut_percent / 100, false) AS alerts
  FROM (
    SELECT hazard, unnest(range(5, 100, 5))::INT AS cut_percent
    FROM (SELECT unnest(['flood', 'cyclone']) AS hazard))
  LEFT JOIN hazard_scores USING (hazard))
GROUP BY hazard, cut_percent
