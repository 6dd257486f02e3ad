SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, src_ip, dst_ip,
    count(*) AS flow_count,
    sum(coalesce(tot_fwd_pkts, 0)::BIGINT + coalesce(tot_bwd_pkts, 0))::BIGINT AS pkt_count,
    count(DISTINCT coalesce(dst_port, 0)) AS unique_dst_ports,
    count(*) FILTER (dst_port IN (80, 443, 8080)) AS http_flows,
    count(*) FILTER (protocol = 17) AS udp_flows,
    count(*) FILTER (dst_port = 21) AS ftp_flows,
    count(*) FILTER (dst_port = 22) AS ssh_flows,
    count(*) FILTER (label = 'Bot') AS bot_votes,
    count(*) FILTER (label = 'Web_Attack_Brute_Force') AS web_bf_votes,
    count(*) FILTER (label = 'Web_Attack_XSS') AS web_xss_votes,
    count(*) FILTER (label = 'Web_Attack_SQL_Injection') AS web_sql_votes,
    count(*) FILTER (label = 'Infiltration') AS infiltration_votes,
    count(*) FILTER (label = 'Heartbleed') AS heartbleed_votes
FROM {{windowed_labels}}
GROUP BY ALL
