SELECT window_start::DATE AS alert_date, count(*) AS alert_count,
    sum(emissions)::BIGINT AS emission_count, count(*) FILTER (emissions > 1) AS rewritten_count,
    list(latency ORDER BY latency)[(count(*) + 1) // 2] AS median_seconds,
    list(latency ORDER BY latency)[(count(*) * 95 + 99) // 100] AS p95_seconds,
    max(latency) AS max_seconds
FROM (
    SELECT window_start, count(*) AS emissions,
        arg_min(epoch_us(inserted_at) - epoch_us(window_end), id) / 1e6 AS latency
    FROM alert_log
    GROUP BY window_start, src_ip, dst_ip
)
GROUP BY alert_date
