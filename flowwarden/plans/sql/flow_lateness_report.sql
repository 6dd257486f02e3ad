WITH delays AS (
    SELECT [10, 30, 60, 600, 3600, 21600] AS delay_list
), marked AS (
    SELECT *, arrived_at > window_start + to_seconds(10 + delay_seconds) AS late
    FROM (SELECT *, unnest((FROM delays)) AS delay_seconds FROM {{windowed_flows}})
    WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL
), windows AS (
    SELECT delay_seconds, count(*) AS all_flows, count(*) FILTER (late) AS late_count,
        count(DISTINCT dst_port) >= 50 OR count(*) >= 200 OR sum(flow_packets) >= 1000 AS fires,
        count(DISTINCT dst_port) FILTER (NOT late) >= 50
            OR count(*) FILTER (NOT late) >= 200
            OR sum(if(late, 0, flow_packets)) >= 1000 AS still_fires
    FROM marked
    GROUP BY delay_seconds, window_start, src_ip, dst_ip
)
SELECT delay_seconds,
    coalesce(sum(all_flows), 0)::BIGINT AS flow_count,
    coalesce(sum(late_count), 0)::BIGINT AS late_flows,
    count(*) FILTER (late_count > 0) AS windows_affected,
    count(*) FILTER (fires) AS alert_count,
    count(*) FILTER (fires AND NOT still_fires) AS alerts_lost
FROM (SELECT unnest(delay_list) AS delay_seconds FROM delays) LEFT JOIN windows USING (delay_seconds)
GROUP BY ALL
