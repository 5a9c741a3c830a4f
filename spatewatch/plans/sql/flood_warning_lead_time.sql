WITH marked AS (
  SELECT *, lag(obs_date) OVER (PARTITION BY region_id ORDER BY obs_date)
    IS DISTINCT FROM obs_date - 1 AS starts
  FROM (SELECT DISTINCT region_id, obs_date FROM finite_scores WHERE flooded = 1)),
floods AS (
  SELECT region_id, start_date, max(obs_date) AS end_date
  FROM (
    SELECT *,
      max(obs_date) FILTER (starts) OVER (PARTITION BY region_id ORDER BY obs_date) AS start_date
    FROM marked)
  GROUP BY ALL)
SELECT floods.*, min(alert.obs_date) AS first_alert, (start_date - first_alert)::INT AS lead_days,
  CASE sign(lead_days) WHEN 1 THEN 'early' WHEN 0 THEN 'same_day' WHEN -1 THEN 'late'
    ELSE 'missed' END AS outcome
FROM floods
LEFT JOIN finite_scores AS alert ON alert.region_id = floods.region_id AND alert.flood_prob > 0.7
  AND alert.obs_date BETWEEN start_date - 6 AND end_date
GROUP BY floods.region_id, start_date, end_date
