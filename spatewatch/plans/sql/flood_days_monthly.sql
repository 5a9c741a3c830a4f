WITH days AS (
  SELECT region_id, obs_time::DATE AS obs_date, avg(rainfall_mm) AS rainfall_mm
  FROM region_cells
  GROUP BY ALL),
weeks AS (
  SELECT *,
    list_sum(list(rainfall_mm) OVER (PARTITION BY region_id ORDER BY obs_date ROWS 6 PRECEDING))
      AS rain7d
  FROM days)
SELECT region_id, date_trunc('month', obs_date)::DATE AS month_start, count(*) AS n_days,
  coalesce(sum(rainfall_mm), 0) AS rainfall_mm, count(*) FILTER (rain7d >= threshold) AS flood_days
FROM weeks
JOIN (SELECT region_id, quantile_cont(rain7d, 0.9::DOUBLE) AS threshold FROM weeks GROUP BY ALL)
  USING (region_id)
GROUP BY ALL
