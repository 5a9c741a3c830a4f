SELECT region_id, obs_date, hazard, concat_ws(':', region_id, obs_date, hazard) AS alert_id,
  nullif(trim(alert_topic, ' '), '') AS topic,
  printf('%s Risk High on %s — Probability: %.2f',
    if(hazard = 'flood', '⚠️ Flood', '🌀 Cyclone'), obs_date::VARCHAR, probability) AS message,
  if(topic IS NULL, 'failed', 'sent') AS status
FROM peak_scores
LEFT JOIN watch_regions USING (region_id)
WHERE probability > 0.7
