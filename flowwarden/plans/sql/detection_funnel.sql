SELECT device_ip,
    (SELECT count(*) FROM flows WHERE flows.dst_ip = device_ip) AS flows_received,
    coalesce(sum(flow_count), 0)::BIGINT AS flows_timed,
    count(window_start) AS window_count,
    max(flow_count) AS peak_flows, max(pkt_count) AS peak_packets, max(unique_dst_ports) AS peak_ports,
    count(*) FILTER (fires) AS windows_firing,
    count(*) FILTER (fires AND src_ip IS NULL) AS windows_unstorable
FROM (
    SELECT *,
        flow_count >= coalesce(dos_flows, 200)
            OR pkt_count >= coalesce(dos_pkts, 1000)
            OR unique_dst_ports >= coalesce(portscan_ports, 50) AS fires
    FROM device_settings LEFT JOIN {{rate_measures}} ON dst_ip = device_ip
)
GROUP BY device_ip
