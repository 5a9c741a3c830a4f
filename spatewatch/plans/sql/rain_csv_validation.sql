SELECT file_id, region_id,
  CASE
    WHEN found.n_records IS NULL THEN 'empty'
    WHEN NOT list_has_all(lines[1], ['Date', 'Rainfall_mm']) THEN 'missing_column'
    WHEN found.bad_dates > 0 THEN 'bad_date'
    ELSE 'ok'
  END AS status,
  coalesce(found.n_records, 0) AS n_records, coalesce(found.bad_dates, 0) AS bad_dates,
  coalesce(found.bad_values, 0) AS bad_values, coalesce(found.repeats, 0) AS repeated_dates
FROM split_rain_files
LEFT JOIN (
  SELECT file_id, count(*) AS n_records, count(*) - count(obs_date) AS bad_dates,
    count(*) - count(rainfall_mm) AS bad_values,
    count(obs_date) - count(DISTINCT obs_date) AS repeats
  FROM rain_records
  GROUP BY ALL) AS found USING (file_id)
