SELECT device_ip, count(packet_id) AS packet_count,
    count(*) FILTER (protocol = 6) AS tcp_packets, count(*) FILTER (protocol = 17) AS udp_packets,
    coalesce(sum(length), 0)::BIGINT AS byte_count, count(DISTINCT time_bucket(INTERVAL 10 SECOND, ts)) AS chunk_count
FROM device_settings
LEFT JOIN (FROM packets WHERE protocol IN (6, 17))
    ON device_ip IN (src_ip, dst_ip) OR nullif(broker_ip, '') IN (src_ip, dst_ip)
GROUP BY device_ip
