SELECT region_id, hazard,
  CASE WHEN today > 0.7 THEN 'today' WHEN week > 0.7 THEN 'this_week' ELSE 'clear' END AS status,
  CASE status WHEN 'today' THEN today WHEN 'this_week' THEN week END AS probability,
  coalesce(n_days, 0)::INT AS days_covered,
  CASE status
    WHEN 'today' THEN printf('%s **%s risk TODAY: %.2f**', siren, title, today)
    WHEN 'this_week' THEN printf('⚠️ %s risk THIS WEEK: %.2f.', title, week)
    ELSE printf('🟢 No significant %s risk this week.', hazard)
  END AS message
FROM (
  SELECT region_id, unnest(['flood', 'cyclone']) AS hazard, unnest(['Flood', 'Cyclone']) AS title,
    unnest(['🚨', '🌀']) AS siren
  FROM watch_regions)
LEFT JOIN (
  SELECT region_id, hazard, max(probability) FILTER (obs_date = '2024-07-15') AS today,
    max(probability) AS week, count(*) AS n_days
  FROM peak_scores
  WHERE obs_date BETWEEN '2024-07-15' AND '2024-07-21'
  GROUP BY ALL) USING (region_id, hazard)
