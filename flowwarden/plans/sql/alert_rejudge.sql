WITH alerts AS (
    SELECT * FROM {{current_alerts_merge}} WHERE dst_ip IN (SELECT device_ip FROM device_settings)
), verdicts AS (
    SELECT id, arg_min(rule_name, priority) AS new_name, arg_min(rule_id, priority) AS new_id
    FROM (FROM alerts UNPIVOT (amount FOR measure IN (COLUMNS('_count$|_ports$|_votes$'))))
    JOIN {{device_triggers}} USING (dst_ip, measure)
    WHERE amount >= threshold
    GROUP BY id
)
SELECT id, window_start, src_ip, dst_ip, rule_attack_name,
    coalesce(new_name, 'BENIGN') AS new_attack_name, coalesce(new_id, 0) AS new_label_id
FROM alerts LEFT JOIN verdicts USING (id)
WHERE new_attack_name <> rule_attack_name
