SELECT window_start, window_end, dst_ip,
    sum(flow_count)::BIGINT AS flow_count, sum(pkt_count)::BIGINT AS pkt_count, count(*) AS source_count,
    first(src_ip ORDER BY sources.flow_count DESC, src_ip) AS top_src_ip, max(flow_count) AS top_src_flows
FROM {{rate_measures}} AS sources
WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL
GROUP BY ALL
HAVING (sum(sources.flow_count) >= 200 OR sum(sources.pkt_count) >= 1000)
    AND max(sources.flow_count) < 200 AND max(sources.pkt_count) < 1000
