WITH used AS (
    SELECT * FROM {{windowed_labels}} WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL
), so_far AS (
    SELECT src_ip, dst_ip, moment,
        count(*) AS flow_count,
        sum(coalesce(tot_fwd_pkts, 0)::BIGINT + coalesce(tot_bwd_pkts, 0))::BIGINT AS pkt_count,
        count(DISTINCT coalesce(dst_port, 0)) AS unique_dst_ports,
        count(*) FILTER (label = 'Bot') AS bot_votes,
        count(*) FILTER (label = 'Web_Attack_Brute_Force') AS web_bf_votes,
        count(*) FILTER (label = 'Web_Attack_XSS') AS web_xss_votes,
        count(*) FILTER (label = 'Web_Attack_SQL_Injection') AS web_sql_votes,
        count(*) FILTER (label = 'Infiltration') AS infiltration_votes,
        count(*) FILTER (label = 'Heartbleed') AS heartbleed_votes
    FROM (SELECT DISTINCT src_ip, dst_ip, window_start, "timestamp" AS moment FROM used)
        JOIN used USING (src_ip, dst_ip, window_start)
    WHERE "timestamp" <= moment
    GROUP BY ALL
), alarms AS (
    SELECT src_ip, dst_ip, moment AS "timestamp", arg_min(rule_name, priority) AS verdict
    FROM (UNPIVOT so_far ON COLUMNS(* EXCLUDE (src_ip, dst_ip, moment)) INTO NAME measure VALUE amount)
        JOIN {{rule_triggers}} USING (measure)
    WHERE amount >= default_threshold
    GROUP BY ALL
), gaps AS (
    SELECT src_ip, dst_ip, label, "timestamp", verdict,
        "timestamp" - lag("timestamp") OVER (PARTITION BY src_ip, dst_ip, label ORDER BY "timestamp") AS gap
    FROM used LEFT JOIN alarms USING (src_ip, dst_ip, "timestamp")
    WHERE label IN (SELECT class_name FROM {{class_dictionary}} WHERE class_name != 'BENIGN')
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 300 SECOND)
        OVER (PARTITION BY src_ip, dst_ip, label ORDER BY "timestamp") AS attack_no
    FROM gaps
), detected AS (
    SELECT *, min("timestamp") FILTER (verdict IS NOT NULL)
        OVER (PARTITION BY src_ip, dst_ip, label, attack_no) AS detected_at
    FROM numbered
)
SELECT src_ip, dst_ip, label, min("timestamp") AS attack_start, max("timestamp") AS attack_end,
    count(*) AS flow_count, detected_at, min(verdict) FILTER ("timestamp" = detected_at) AS rule_attack_name,
    (epoch_us(detected_at) - epoch_us(min("timestamp"))) / 1e6 AS delay_seconds,
    nullif(count(*) FILTER ("timestamp" <= detected_at), 0) AS flows_until_detection
FROM detected
GROUP BY src_ip, dst_ip, label, attack_no, detected_at
