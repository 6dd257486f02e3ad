SELECT time_bucket(INTERVAL 10 SECOND, ts) AS chunk_start, *
FROM packets
WHERE ts IS NOT NULL AND protocol IN (6, 17)
    AND (src_ip IN ('192.168.151.210', '192.168.150.137') OR dst_ip IN ('192.168.151.210', '192.168.150.137'))
QUALIFY dense_rank() OVER (ORDER BY chunk_start DESC) <= 120
