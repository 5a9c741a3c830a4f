SELECT region_id, obs_date, hazard,
  first(probability ORDER BY issued_at, probability DESC) AS first_prob,
  last(probability ORDER BY issued_at, probability) AS last_prob,
  max(issued_at) AS revised_at, if(last_prob > 0.7, 'raised', 'withdrawn') AS change
FROM hazard_scores
WHERE probability IS NOT NULL
GROUP BY region_id, obs_date, hazard
HAVING (first_prob > 0.7) <> (last_prob > 0.7)
