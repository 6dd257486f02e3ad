SELECT dst_ip, src_ip,
    (row_number() OVER (PARTITION BY dst_ip ORDER BY count(*) DESC, sum(flow_count) DESC, src_ip))::INTEGER
        AS attacker_rank,
    count(*) AS alert_count, sum(flow_count)::BIGINT AS flow_count, count(DISTINCT rule_attack_name) AS attack_types,
    min(window_start) AS first_seen, max(window_start) AS last_seen
FROM {{current_alerts_merge}}
GROUP BY dst_ip, src_ip
QUALIFY attacker_rank <= 3
