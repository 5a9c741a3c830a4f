-- One row per prediction and hazard.
SELECT region_id, obs_date, 'flood' AS hazard, flood_prob AS probability, flooded AS label,
  issued_at
FROM finite_scores
UNION ALL
SELECT region_id, obs_date, 'cyclone', cyclone_prob, cyclone_flag, issued_at FROM finite_scores
