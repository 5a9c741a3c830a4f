WITH scored AS (SELECT * FROM hazard_scores WHERE year(obs_date) = 2024)
SELECT 'daily' AS panel, region_id, obs_date, hazard, probability,
  CASE WHEN probability > 0.7 THEN 'red' WHEN hazard = 'flood' THEN 'blue' ELSE 'green' END AS label
FROM scored
UNION ALL
SELECT 'monthly', region_id, date_trunc('month', obs_date)::DATE, hazard, avg(probability), NULL
FROM scored
GROUP BY ALL
UNION ALL
SELECT 'calendar', region_id, obs_date, NULL, NULL,
  if(flood_prob > 0.7 OR cyclone_prob > 0.7, 'High', 'Low')
FROM finite_scores
WHERE year(obs_date) = 2024
UNION ALL
SELECT 'outlook', region_id, DATE '2024-07-15', hazard,
  CASE WHEN today > 0.7 THEN today WHEN week > 0.7 THEN week END,
  CASE WHEN today > 0.7 THEN 'today' WHEN week > 0.7 THEN 'this_week' ELSE 'clear' END
FROM (
  SELECT region_id, hazard, max(probability) FILTER (obs_date = '2024-07-15') AS today,
    max(probability) FILTER (obs_date BETWEEN '2024-07-15' AND '2024-07-21') AS week
  FROM scored
  GROUP BY ALL)
