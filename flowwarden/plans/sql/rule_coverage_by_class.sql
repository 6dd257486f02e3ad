SELECT *, flow_count / sum(flow_count) OVER (PARTITION BY label) AS flow_share
FROM (
    SELECT label, coalesce(rule_attack_name, 'BENIGN') AS rule_attack_name,
        count(*) AS flow_count, count(DISTINCT (window_start, src_ip, dst_ip)) AS window_count
    FROM {{windowed_labels}}
    JOIN {{class_dictionary}} ON label = class_name
    LEFT JOIN {{rule_alerts}} USING (window_start, src_ip, dst_ip)
    WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL
    GROUP BY ALL
)
