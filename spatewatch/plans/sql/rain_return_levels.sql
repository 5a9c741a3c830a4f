-- A Gumbel fit by moments to the wettest day of each year.
SELECT region_id, return_years, n_years, years_left_out,
  CASE WHEN n_years >= 3 THEN
    mean - spread * sqrt(6) / pi()
      * (0.5772156649015329 + ln(ln(return_years / (return_years - 1))))
  END AS rainfall_mm
FROM (
  SELECT region_id, count(wettest) AS n_years, avg(wettest) AS mean, stddev_samp(wettest) AS spread,
    count(*) - count(wettest) AS years_left_out, unnest([2, 5, 10, 25]) AS return_years
  FROM (
    SELECT region_id, max(rainfall_mm) AS wettest
    FROM current_rain
    GROUP BY region_id, year(obs_date))
  GROUP BY region_id)
