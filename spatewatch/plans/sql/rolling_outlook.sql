SELECT day.region_id, day.obs_date AS as_of, day.hazard, coalesce(day.probability, 0) AS today_prob,
  max(ahead.probability) AS week_peak,
  first(ahead.obs_date ORDER BY ahead.probability DESC, ahead.obs_date)
    FILTER (ahead.probability IS NOT NULL) AS peak_date,
  count(*)::INT AS days_covered,
  CASE WHEN today_prob > 0.7 THEN 'today' WHEN week_peak > 0.7 THEN 'this_week' ELSE 'clear' END
    AS status
FROM peak_scores AS day
JOIN peak_scores AS ahead ON ahead.region_id = day.region_id AND ahead.hazard = day.hazard
  AND ahead.obs_date BETWEEN day.obs_date AND day.obs_date + 6
GROUP BY day.region_id, day.obs_date, day.hazard, day.probability
