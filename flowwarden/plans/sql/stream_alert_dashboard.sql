SELECT date_trunc('hour', window_start) AS hour_start, rule_attack_name, count(*) AS alert_count,
    sum(flow_count)::BIGINT AS flow_count, coalesce(sum(pkt_count), 0)::BIGINT AS pkt_count
FROM {{current_alerts_merge}}
GROUP BY ALL
