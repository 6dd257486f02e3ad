-- The rules with each device's own thresholds.
SELECT device_ip AS dst_ip, priority, rule_name, rule_id, measure, coalesce(own, default_threshold) AS threshold
FROM (
    FROM device_settings UNPIVOT INCLUDE NULLS (own FOR setting IN (COLUMNS(* EXCLUDE (device_ip, broker_ip))))
) JOIN {{rule_triggers}} USING (setting)
