WITH accepted AS (
    SELECT * FROM {{windowed_flows}}
    WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL AND arrived_at BETWEEN ts AND ts + INTERVAL 600 SECOND
), windows AS (
    SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, src_ip, dst_ip,
        count(*) AS flow_count, sum(flow_packets)::BIGINT AS pkt_count, count(DISTINCT dst_port) AS unique_dst_ports
    FROM accepted
    GROUP BY ALL
)
SELECT window_start, window_end, src_ip, dst_ip,
    if(unique_dst_ports >= 50, 2, 1) AS rule_label_id,
    if(unique_dst_ports >= 50, 'PortScan', 'DoS_HighRate') AS rule_attack_name,
    flow_count, pkt_count, unique_dst_ports
FROM windows
WHERE (unique_dst_ports >= 50 OR flow_count >= 200 OR pkt_count >= 1000)
    AND window_end <= (SELECT max(ts) FROM accepted) - INTERVAL 600 SECOND
