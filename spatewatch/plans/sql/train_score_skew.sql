WITH numbered AS (
  SELECT *,
    row_number() OVER (PARTITION BY region_id ORDER BY obs_date, rainfall_mm NULLS LAST) AS n
  FROM valid_rain),
sums AS (
  SELECT region_id, obs_date,
    sum(coalesce(rainfall_mm, 0)) OVER (PARTITION BY region_id ORDER BY n ROWS 9 PRECEDING) AS warm,
    sum(coalesce(rainfall_mm, 0)) OVER (
      PARTITION BY region_id, year(obs_date) ORDER BY n ROWS 9 PRECEDING) AS cold
  FROM numbered)
SELECT region_id, count(*) AS n_rows,
  count(*) FILTER (abs(warm - cold) > 0.000001) AS cold_start_rows,
  count(anywhere.n_points) AS flagged_anywhere, count(in_box.n_points) AS flagged_in_box
FROM sums
LEFT JOIN any_storm_days AS anywhere USING (obs_date)
LEFT JOIN region_storm_days AS in_box USING (region_id, obs_date)
WHERE year(obs_date) = 2024
GROUP BY ALL
