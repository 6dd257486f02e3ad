SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, src_ip, dst_ip,
    if(unique_dst_ports >= 50, 2, 1) AS rule_label_id,
    if(unique_dst_ports >= 50, 'PortScan', 'DoS_HighRate') AS rule_attack_name,
    flow_count, pkt_count, unique_dst_ports
FROM (
    SELECT time_bucket(INTERVAL 10 SECOND, flow_start) AS window_start, src_ip, dst_ip, count(*) AS flow_count,
        sum(tot_fwd_pkts + tot_bwd_pkts)::BIGINT AS pkt_count, count(DISTINCT dst_port) AS unique_dst_ports
    FROM {{packet_flow_assembly}}
    GROUP BY ALL
)
WHERE unique_dst_ports >= 50 OR flow_count >= 200 OR pkt_count >= 1000
