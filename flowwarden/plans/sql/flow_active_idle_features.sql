WITH marked AS (
    SELECT *, count(*) FILTER (gap > 5) OVER (PARTITION BY first_packet_id ORDER BY place) AS period_no
    FROM {{flow_packets}}
), periods AS (
    SELECT first_packet_id, (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS active, max(gap) FILTER (gap > 5) AS idle
    FROM marked
    GROUP BY first_packet_id, period_no
)
SELECT first_packet_id, count(*) AS active_periods,
    max(active) AS active_max, min(active) AS active_min, avg(active) AS active_mean, stddev_pop(active) AS active_std,
    coalesce(max(idle), 0) AS idle_max, coalesce(min(idle), 0) AS idle_min,
    coalesce(avg(idle), 0) AS idle_mean, coalesce(stddev_pop(idle), 0) AS idle_std
FROM periods
GROUP BY first_packet_id
