WITH verdicts AS (
    SELECT window_start, src_ip, dst_ip,
        arg_min(rule_id, priority) AS rule_label_id, arg_min(rule_name, priority) AS rule_attack_name
    FROM {{measure_values}} JOIN {{device_triggers}} USING (dst_ip, measure)
    WHERE amount >= threshold
    GROUP BY ALL
)
SELECT window_start, window_end, src_ip, dst_ip, rule_label_id, rule_attack_name,
    windows.* EXCLUDE (window_start, window_end, src_ip, dst_ip)
FROM {{window_measures}} AS windows JOIN verdicts USING (window_start, src_ip, dst_ip)
