SELECT window_start, window_end, src_ip, dst_ip,
    if(unique_dst_ports >= 50, 2, 1) AS rule_label_id,
    if(unique_dst_ports >= 50, 'PortScan', 'DoS_HighRate') AS rule_attack_name,
    flow_count, pkt_count, unique_dst_ports
FROM {{rate_measures}}
WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL AND (unique_dst_ports >= 50 OR flow_count >= 200 OR pkt_count >= 1000)
