SELECT region_id, obs_date, hazard, max(probability) AS probability FROM hazard_scores GROUP BY ALL
