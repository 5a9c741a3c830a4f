SELECT region_id, quantile_cont(rain7d, 0.9::DOUBLE) AS threshold FROM training_sums GROUP BY ALL
