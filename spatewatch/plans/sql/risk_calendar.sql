SELECT region_id, obs_date, month(obs_date)::INT AS month, monthname(obs_date) AS month_name,
  day(obs_date)::INT AS day, if(flood_prob > 0.7, 'High', 'Low') AS flood_risk,
  if(cyclone_prob > 0.7, 'High', 'Low') AS cyclone_risk,
  if('High' IN (flood_risk, cyclone_risk), 'High', 'Low') AS risk
FROM finite_scores
