-- Every usable packet with its flow, its place and direction in it, and the gaps before it in seconds.
WITH ends AS (
    SELECT *,
        least({'ip': src_ip, 'port': src_port}, {'ip': dst_ip, 'port': dst_port}) AS a,
        greatest({'ip': src_ip, 'port': src_port}, {'ip': dst_ip, 'port': dst_port}) AS b,
        row_number() OVER (ORDER BY ts, packet_id) AS place
    FROM packets
    WHERE protocol IN (6, 17) AND ts IS NOT NULL
        AND src_ip IS NOT NULL AND src_port IS NOT NULL AND dst_ip IS NOT NULL AND dst_port IS NOT NULL
), breaks AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY a, b, protocol ORDER BY place) + INTERVAL 120 SECOND AS timed_out
    FROM ends
), numbered AS (
    SELECT *, count(*) FILTER (timed_out) OVER (PARTITION BY a, b, protocol ORDER BY place) AS flow_no
    FROM breaks
)
SELECT *,
    first(packet_id) OVER flow AS first_packet_id,
    src_ip = first(src_ip) OVER flow AND src_port = first(src_port) OVER flow AS fwd,
    (epoch_us(ts) - epoch_us(lag(ts) OVER flow)) / 1e6 AS gap,
    (epoch_us(ts) - epoch_us(lag(ts) OVER side)) / 1e6 AS side_gap
FROM numbered
WINDOW flow AS (PARTITION BY a, b, protocol, flow_no ORDER BY place),
    side AS (PARTITION BY a, b, protocol, flow_no, src_ip, src_port ORDER BY place)
