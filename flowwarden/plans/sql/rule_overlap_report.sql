WITH matches AS (
    SELECT DISTINCT window_start, src_ip, dst_ip, rule_name
    FROM {{measure_values}} JOIN {{rule_triggers}} USING (measure)
    WHERE amount >= default_threshold
)
SELECT rule_attack_name AS winning_rule, rule_name AS matching_rule, rule_attack_name <> rule_name AS masked,
    count(*) AS window_count, sum(flow_count)::BIGINT AS flow_count
FROM {{rule_alerts}} JOIN matches USING (window_start, src_ip, dst_ip)
GROUP BY ALL
