SELECT obs_date, hazard,
  row_number() OVER (PARTITION BY obs_date, hazard ORDER BY probability DESC, region_id)::INT
    AS place,
  region_id, region_name, probability
FROM peak_scores
LEFT JOIN watch_regions USING (region_id)
WHERE probability > 0.7
QUALIFY place <= 10
