WITH row_counts AS (
  SELECT region_id, count(*) AS n, count(*) - count(obs_date) AS bad,
    count(obs_date) FILTER (rainfall_mm IS NULL) AS blank,
    count(*) FILTER (received_at::DATE > obs_date + 1) AS late
  FROM dated_deliveries
  GROUP BY ALL),
days AS (
  SELECT region_id, obs_date, count(*) AS copies,
    obs_date - lag(obs_date) OVER (PARTITION BY region_id ORDER BY obs_date) - 1 AS gap
  FROM valid_rain
  GROUP BY region_id, obs_date),
day_counts AS (
  SELECT region_id, min(obs_date) AS first_date, max(obs_date) AS last_date, count(*) AS dates,
    count(*) FILTER (copies > 1) AS repeated, max(gap) AS gap
  FROM days
  GROUP BY ALL)
SELECT region_id, coalesce(n, 0) AS n_rows, coalesce(bad, 0) AS bad_dates, first_date, last_date,
  coalesce(dates, 0) AS n_dates, coalesce(repeated, 0) AS repeated_dates,
  coalesce(last_date - first_date + 1 - dates, 0) AS missing_days, coalesce(gap, 0) AS longest_gap,
  coalesce(blank, 0) AS missing_values, coalesce(late, 0) AS late_rows
FROM (SELECT region_id FROM watch_regions UNION SELECT region_id FROM daily_rain)
LEFT JOIN row_counts USING (region_id)
LEFT JOIN day_counts USING (region_id)
