WITH flows AS (
    SELECT NULL AS flow_id, NULL AS arrived_at,
        max(cell) FILTER (column_no = 1) AS src_ip,
        max(cell) FILTER (column_no = 2) AS dst_ip,
        (max(cell) FILTER (column_no = 4 AND is_integer))::INTEGER AS dst_port,
        max(cell) FILTER (column_no = 6) AS "timestamp",
        (max(cell) FILTER (column_no = 12 AND is_integer))::INTEGER AS tot_fwd_pkts,
        (max(cell) FILTER (column_no = 13 AND is_integer))::INTEGER AS tot_bwd_pkts
    FROM {{csv_cells}}
    GROUP BY file_name, line_no
)
SELECT * FROM {{rate_alerts}} WHERE dst_ip = '192.168.151.210'
