SELECT bit_count(grouping(alert_date, rule_attack_name, dst_ip))::INTEGER AS rollup_level,
    alert_date, rule_attack_name, dst_ip, count(*) AS alert_count, count(DISTINCT src_ip) AS source_count,
    sum(flow_count)::BIGINT AS flow_count, coalesce(sum(pkt_count), 0)::BIGINT AS pkt_count
FROM (SELECT *, window_start::DATE AS alert_date FROM {{current_alerts_merge}})
GROUP BY ROLLUP (alert_date, rule_attack_name, dst_ip)
HAVING count(*) > 0
