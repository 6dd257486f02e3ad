SELECT flow_id, ts, live.src_ip, live.dst_ip, id AS alert_id, rule_attack_name, inserted_at AS alerted_at,
    live.dst_ip IS NOT DISTINCT FROM alerts.dst_ip AS same_target
FROM {{timed_flows}} AS live
ASOF JOIN (FROM alert_log QUALIFY id = max(id) OVER (PARTITION BY src_ip, inserted_at)) AS alerts
    ON live.src_ip = alerts.src_ip AND ts >= inserted_at
