WITH trained AS (
    SELECT feature_name, avg(cleaned) AS train_mean, avg((cleaned = 0)::INTEGER) AS train_zero_share,
        min(cleaned) AS lowest, max(cleaned) AS highest, if(lowest < highest, stddev_samp(cleaned), NULL) AS deviation
    FROM {{feature_names}} LEFT JOIN {{training_feature_values}} USING (feature_name)
    GROUP BY feature_name
)
SELECT feature_name, train_mean, avg(cleaned) AS live_mean,
    train_zero_share, avg((cleaned = 0)::INTEGER) AS live_zero_share,
    (avg(cleaned) - train_mean) / deviation AS mean_shift,
    count(*) FILTER (cleaned < lowest OR cleaned > highest) AS out_of_range_count
FROM trained LEFT JOIN (FROM {{live_feature_values}} WHERE isfinite(cleaned)) USING (feature_name)
GROUP BY feature_name, train_mean, train_zero_share, deviation
