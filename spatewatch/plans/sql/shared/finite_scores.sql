SELECT * REPLACE (
  CASE WHEN isfinite(rainfall_mm) THEN rainfall_mm END AS rainfall_mm,
  CASE WHEN isfinite(flood_prob) THEN flood_prob END AS flood_prob,
  CASE WHEN isfinite(cyclone_prob) THEN cyclone_prob END AS cyclone_prob)
FROM risk_scores
