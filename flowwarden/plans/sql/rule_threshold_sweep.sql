WITH trials AS (
    SELECT DISTINCT setting AS setting_name, percent_of_default,
        ceil(default_threshold * percent_of_default / 100)::INTEGER AS threshold
    FROM (SELECT *, unnest([50, 100, 200, 400]) AS percent_of_default FROM {{rule_triggers}})
), hostile AS (
    SELECT DISTINCT window_start, src_ip, dst_ip, true AS is_hostile
    FROM {{windowed_labels}} JOIN {{class_dictionary}} ON label = class_name
    WHERE class_id > 0 AND src_ip IS NOT NULL AND dst_ip IS NOT NULL
), alerts AS (
    SELECT DISTINCT setting_name, percent_of_default, window_start, src_ip, dst_ip
    FROM {{measure_values}} JOIN {{rule_triggers}} USING (measure)
    JOIN trials ON amount >= if(setting = setting_name, threshold, default_threshold)
)
SELECT setting_name, percent_of_default, threshold,
    count(window_start) AS alert_count,
    count(window_start) - count(is_hostile) AS false_alerts,
    (SELECT count(*) FROM hostile) - count(is_hostile) AS missed_windows
FROM trials
LEFT JOIN alerts USING (setting_name, percent_of_default)
LEFT JOIN hostile USING (window_start, src_ip, dst_ip)
GROUP BY setting_name, percent_of_default, threshold
