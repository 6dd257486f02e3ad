SELECT a.ip AS ip_a, a.port AS port_a, b.ip AS ip_b, b.port AS port_b, protocol,
    min(ts) AS flow_start, max(ts) AS flow_end, count(*) AS packet_count,
    count(*) FILTER (src_ip = a.ip AND src_port = a.port) AS packets_from_a,
    coalesce(sum(length), 0)::BIGINT AS byte_count
FROM {{flow_packets}}
GROUP BY a, b, protocol, flow_no
