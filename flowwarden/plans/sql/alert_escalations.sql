SELECT id, window_start, src_ip, dst_ip, rule_attack_name,
    lag(id) OVER alert AS previous_id, lag(rule_attack_name) OVER alert AS previous_attack_name,
    flow_count - lag(flow_count) OVER alert AS added_flows,
    (epoch_us(inserted_at) - epoch_us(lag(inserted_at) OVER alert)) / 1e6 AS seconds_later
FROM alert_log
WINDOW alert AS (PARTITION BY window_start, src_ip, dst_ip ORDER BY id)
QUALIFY rule_attack_name <> previous_attack_name
