SELECT *, count(*) OVER alert AS emission_count, min(inserted_at) OVER alert AS first_inserted_at
FROM alert_log
WINDOW alert AS (PARTITION BY window_start, src_ip, dst_ip)
QUALIFY id = max(id) OVER alert
