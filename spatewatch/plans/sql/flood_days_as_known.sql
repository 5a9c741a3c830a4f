-- Replays the series for every scored day, as far as it had been delivered by the next day.
WITH final AS (
  SELECT region_id, obs_date,
    list_sum(list(rainfall_mm) OVER (PARTITION BY region_id ORDER BY obs_date ROWS 6 PRECEDING))
      AS rain7d
  FROM current_rain
  QUALIFY year(obs_date) = 2024
),
replayed AS (
  SELECT region_id, final.obs_date, version.obs_date AS summed_date,
    max((received_at, coalesce(rainfall_mm, '-inf'), rainfall_mm))[3] AS rainfall_mm
  FROM final
  JOIN valid_rain AS version USING (region_id)
  WHERE version.obs_date <= final.obs_date AND received_at::DATE <= final.obs_date + 1
  GROUP BY ALL
),
known AS (
  SELECT region_id, obs_date, list_sum(list(rainfall_mm ORDER BY summed_date)[-7:]) AS known_rain7d
  FROM replayed
  GROUP BY ALL
  HAVING max(summed_date) = obs_date
),
cuts AS (
  SELECT region_id, quantile_cont(rain7d, 0.9::DOUBLE) AS threshold
  FROM (
    SELECT region_id, list_sum(list(rainfall_mm) OVER (
      PARTITION BY region_id ORDER BY obs_date, rainfall_mm NULLS LAST ROWS 6 PRECEDING)) AS rain7d
    FROM valid_rain
    WHERE year(obs_date) BETWEEN 2019 AND 2023 AND year(received_at) < 2024)
  GROUP BY ALL
)
SELECT region_id, obs_date, rain7d, known_rain7d, threshold,
  CASE
    WHEN rain7d >= threshold AND known_rain7d >= threshold THEN 'seen'
    WHEN rain7d >= threshold THEN 'missed'
    WHEN known_rain7d >= threshold THEN 'withdrawn'
    ELSE 'quiet'
  END AS outcome
FROM final
LEFT JOIN known USING (region_id, obs_date)
LEFT JOIN cuts USING (region_id)
