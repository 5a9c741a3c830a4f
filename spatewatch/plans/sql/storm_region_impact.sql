SELECT stay.*, count(day.rainfall_mm) AS rain_dates, sum(day.rainfall_mm) AS rainfall_mm
FROM (
  SELECT region_id, sid, min(iso_time)::DATE AS first_date, max(iso_time)::DATE AS last_date,
    max(wind) AS peak_wind
  FROM region_points
  WHERE sid IS NOT NULL
  GROUP BY ALL) AS stay
LEFT JOIN (
  SELECT region_id, obs_date, avg(rainfall_mm) AS rainfall_mm FROM valid_rain GROUP BY ALL) AS day
  ON day.region_id = stay.region_id AND day.obs_date BETWEEN first_date AND last_date
GROUP BY ALL
