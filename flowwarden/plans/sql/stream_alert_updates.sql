WITH batched AS (
    SELECT *, time_bucket(INTERVAL 12 HOUR, arrived_at) AS arrived_in FROM {{windowed_flows}}
), running AS (
    SELECT batch_start, window_start, src_ip, dst_ip,
        count(*) AS flow_count, sum(flow_packets)::BIGINT AS pkt_count, count(DISTINCT dst_port) AS unique_dst_ports
    FROM (SELECT DISTINCT arrived_in AS batch_start, window_start, src_ip, dst_ip FROM batched)
    JOIN batched USING (window_start, src_ip, dst_ip)
    WHERE arrived_in <= batch_start
    GROUP BY ALL
)
SELECT batch_start, window_start, window_start + INTERVAL 10 SECOND AS window_end, src_ip, dst_ip,
    if(unique_dst_ports >= 50, 2, 1) AS rule_label_id,
    if(unique_dst_ports >= 50, 'PortScan', 'DoS_HighRate') AS rule_attack_name,
    flow_count, pkt_count, unique_dst_ports
FROM running
WHERE unique_dst_ports >= 50 OR flow_count >= 200 OR pkt_count >= 1000
