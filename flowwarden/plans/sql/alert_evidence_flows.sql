SELECT flow_id, window_start, src_ip, dst_ip, rule_attack_name, ts, dst_port, flow_packets,
    row_number() OVER (PARTITION BY window_start, src_ip, dst_ip ORDER BY ts, flow_id) AS flow_no
FROM {{windowed_flows}} JOIN {{rate_alerts}} USING (window_start, src_ip, dst_ip)
