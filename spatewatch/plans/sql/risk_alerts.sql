SELECT region_id, obs_date, hazard, probability,
  printf('%s Risk High on %s — Probability: %.2f',
    if(hazard = 'flood', '⚠️ Flood', '🌀 Cyclone'), obs_date::VARCHAR, probability) AS message
FROM hazard_scores
WHERE probability > 0.7
