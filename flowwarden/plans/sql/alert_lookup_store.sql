SELECT window_start::DATE AS alert_date, rule_attack_name, src_ip, dst_ip, count(*) AS row_count,
    min(id) AS first_id, max(id) AS last_id, min(window_start) AS first_window_start, max(window_end) AS last_window_end
FROM alert_log
GROUP BY ALL
