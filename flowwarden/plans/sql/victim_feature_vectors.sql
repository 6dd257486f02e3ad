SELECT flow_id, ts, src_ip, list(cleaned ORDER BY feature_no) AS features
FROM {{timed_flows}} JOIN {{live_feature_values}} USING (flow_id)
WHERE dst_ip = '192.168.151.210'
GROUP BY ALL
