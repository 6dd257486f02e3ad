-- The timed flows with their window, their port and their packets in both directions.
SELECT flow_id, arrived_at, ts, time_bucket(INTERVAL 10 SECOND, ts) AS window_start, src_ip, dst_ip,
    coalesce(dst_port, 0) AS dst_port,
    coalesce(tot_fwd_pkts, 0)::BIGINT + coalesce(tot_bwd_pkts, 0) AS flow_packets
FROM {{timed_flows}}
