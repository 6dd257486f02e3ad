SELECT feature_no, feature_name, count(flow_id) AS row_count, count(flow_id) - count(raw) AS null_count,
    count(*) FILTER (isnan(raw)) AS nan_count, count(*) FILTER (isinf(raw)) AS infinite_count,
    count(*) FILTER (raw = 0) AS zero_count, count(*) FILTER (isfinite(raw) AND raw < 0) AS negative_count,
    min(raw) FILTER (isfinite(raw)) AS min_value, max(raw) FILTER (isfinite(raw)) AS max_value,
    avg(raw) FILTER (isfinite(raw)) AS mean_value
FROM {{feature_names}} LEFT JOIN {{live_feature_values}} USING (feature_no, feature_name)
GROUP BY ALL
