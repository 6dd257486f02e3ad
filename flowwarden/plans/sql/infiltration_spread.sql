WITH RECURSIVE contacts AS MATERIALIZED (
    SELECT DISTINCT src_ip, dst_ip, ts FROM {{timed_flows}} WHERE dst_ip IS NOT NULL
), exposures AS (
    SELECT dst_ip AS host_ip, window_start AS since, true AS alerted
    FROM alert_log
    WHERE rule_attack_name = 'Infiltration'
    UNION
    SELECT dst_ip, ts, false FROM exposures JOIN contacts ON src_ip = host_ip AND ts >= since
)
SELECT host_ip, min(since) AS exposed_at, bool_or(alerted) AS was_alerted
FROM exposures
GROUP BY host_ip
