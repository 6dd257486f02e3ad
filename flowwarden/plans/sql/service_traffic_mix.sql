SELECT date_trunc('hour', ts) AS hour_start, dst_ip, count(*) AS flow_count,
    sum(coalesce(tot_fwd_pkts, 0)::BIGINT + coalesce(tot_bwd_pkts, 0))::BIGINT AS pkt_count,
    sum(coalesce(totlen_fwd_pkts, 0)::BIGINT + coalesce(totlen_bwd_pkts, 0))::BIGINT AS byte_count,
    count(DISTINCT src_ip) AS source_count,
    count(*) FILTER (dst_port IN (80, 443, 8080)) AS http_flows,
    count(*) FILTER (dst_port = 21) AS ftp_flows,
    count(*) FILTER (dst_port = 22) AS ssh_flows,
    count(*) FILTER (dst_port = 1883) AS mqtt_flows,
    count(*) FILTER (protocol = 17) AS udp_flows
FROM {{timed_flows}}
WHERE dst_ip IS NOT NULL
GROUP BY ALL
