SELECT region_id, obs_date, hazard, probability,
  CASE WHEN probability > 0.7 THEN 'red' WHEN hazard = 'flood' THEN 'blue' ELSE 'green' END
    AS colour
FROM hazard_scores
