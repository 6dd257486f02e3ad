WITH hours AS (
    SELECT date_trunc('hour', ts) AS hour_start, src_ip, dst_ip, count(DISTINCT dst_port) AS unique_dst_ports
    FROM {{windowed_flows}}
    GROUP BY ALL
), windows AS (
    SELECT date_trunc('hour', window_start) AS hour_start, src_ip, dst_ip,
        max(unique_dst_ports) AS peak_window_ports, count(*) AS window_count, sum(flow_count)::BIGINT AS flow_count
    FROM {{rate_measures}}
    GROUP BY ALL
)
SELECT * FROM hours JOIN windows USING (hour_start, src_ip, dst_ip)
WHERE unique_dst_ports >= 50 AND peak_window_ports < 50
