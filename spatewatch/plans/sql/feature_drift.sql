WITH counts AS (
  SELECT feature, x, count(*) FILTER (year(obs_date) < 2024) AS train,
    count(*) FILTER (year(obs_date) = 2024) AS score
  FROM all_year_sums UNPIVOT (x FOR feature IN (rainfall_mm, rain3d, rain7d, rain10d))
  WHERE year(obs_date) BETWEEN 2019 AND 2024
  GROUP BY ALL),
shares AS (
  SELECT *,
    sum(train) OVER up_to / nullif(sum(train) OVER whole, 0)
      - sum(score) OVER up_to / nullif(sum(score) OVER whole, 0) AS gap
  FROM counts
  WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY x))
SELECT feature, coalesce(sum(train), 0)::BIGINT AS n_train,
  coalesce(sum(score), 0)::BIGINT AS n_score,
  sum(x * train) / nullif(n_train, 0) AS train_mean,
  sum(x * score) / nullif(n_score, 0) AS score_mean,
  max(abs(gap)) AS distance
FROM (SELECT unnest(['rainfall_mm', 'rain3d', 'rain7d', 'rain10d']) AS feature)
LEFT JOIN shares USING (feature)
GROUP BY feature
