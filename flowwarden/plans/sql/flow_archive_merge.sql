SELECT first_id AS flow_id, ts, src_ip, dst_ip, first_arrived_at, last_arrived_at, deliveries
FROM (
    SELECT * EXCLUDE (flow_id, arrived_at), first(flow_id ORDER BY arrived_at, flow_id) AS first_id,
        min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at, count(*) AS deliveries
    FROM {{timed_flows}}
    GROUP BY ALL
)
