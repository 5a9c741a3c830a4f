-- Rainfall deliveries, with an invalid date or a non-finite value as null.
SELECT region_id,
    CASE WHEN regexp_full_match(obs_date, '\d{4}-\d\d-\d\d') AND obs_date >= '0001'
      THEN try_cast(obs_date AS DATE) END AS obs_date,
    CASE WHEN isfinite(rainfall_mm) THEN rainfall_mm END AS rainfall_mm,
    received_at
FROM daily_rain
