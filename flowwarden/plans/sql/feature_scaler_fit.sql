SELECT feature_no, feature_name, count(record_id) AS row_count, coalesce(avg(cleaned), 0) AS mean_value,
    if(min(cleaned) < max(cleaned), stddev_samp(cleaned), 0) AS std_value
FROM {{feature_names}} LEFT JOIN {{training_feature_values}} USING (feature_no, feature_name)
GROUP BY ALL
