-- Flows, packets and ports per window and host pair of the live flows.
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, src_ip, dst_ip,
    count(*) AS flow_count, sum(flow_packets)::BIGINT AS pkt_count, count(DISTINCT dst_port) AS unique_dst_ports
FROM {{windowed_flows}}
GROUP BY ALL
