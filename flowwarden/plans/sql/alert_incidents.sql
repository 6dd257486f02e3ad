WITH marked AS (
    SELECT *, window_start > lag(window_end) OVER series + INTERVAL 300 SECOND AS starts_anew
    FROM {{current_alerts_merge}}
    WINDOW series AS (PARTITION BY src_ip, dst_ip, rule_attack_name ORDER BY window_start)
), numbered AS (
    SELECT *, count(*) FILTER (starts_anew) OVER series AS incident_no
    FROM marked
    WINDOW series AS (PARTITION BY src_ip, dst_ip, rule_attack_name ORDER BY window_start)
)
SELECT src_ip, dst_ip, rule_attack_name, min(window_start) AS incident_start, max(window_end) AS incident_end,
    count(*) AS alert_count, sum(flow_count)::BIGINT AS flow_count, coalesce(sum(pkt_count), 0)::BIGINT AS pkt_count,
    max(flow_count) AS peak_flows
FROM numbered
GROUP BY src_ip, dst_ip, rule_attack_name, incident_no
