-- DuckDB 2.0 exhausts its memory on this join unless the scaling is materialized first.
WITH scaling AS MATERIALIZED {{feature_scaler_fit}}
SELECT flow_id, list(if(std_value = 0, 0, cleaned / std_value) ORDER BY feature_no) AS features
FROM {{live_feature_values}} JOIN scaling USING (feature_no)
GROUP BY flow_id
