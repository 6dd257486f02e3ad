WITH placed AS {{flow_packets}}, data_packets AS (
    -- Packets that one end sent in the same microsecond stay together.
    SELECT *, (min(place) OVER (PARTITION BY first_packet_id, fwd, ts), place) AS turn FROM placed WHERE payload_len > 0
), marked AS (
    SELECT *, fwd <> lag(fwd) OVER flow OR ts > lag(ts) OVER flow + INTERVAL 1 SECOND AS starts_run
    FROM data_packets
    WINDOW flow AS (PARTITION BY first_packet_id ORDER BY turn)
), bulks AS (
    SELECT first_packet_id, fwd, count(*) AS pkts, sum(payload_len) AS byts,
        (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS lasted
    FROM (SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY first_packet_id ORDER BY turn) AS run FROM marked)
    GROUP BY first_packet_id, fwd, run
    HAVING count(*) >= 4
), subflows AS (
    SELECT first_packet_id, count(*) FILTER (gap > 5) + 1 AS subflow_count,
        count(*) FILTER (fwd) // subflow_count AS subflow_fwd_pkts,
        count(*) FILTER (NOT fwd) // subflow_count AS subflow_bwd_pkts,
        coalesce(sum(length) FILTER (fwd), 0)::BIGINT // subflow_count AS subflow_fwd_byts,
        coalesce(sum(length) FILTER (NOT fwd), 0)::BIGINT // subflow_count AS subflow_bwd_byts
    FROM placed
    GROUP BY first_packet_id
)
SELECT first_packet_id,
    coalesce(avg(byts) FILTER (fwd), 0) AS fwd_byts_b_avg,
    coalesce(avg(pkts) FILTER (fwd), 0) AS fwd_pkts_b_avg,
    coalesce(sum(byts) FILTER (fwd) / nullif(sum(lasted) FILTER (fwd), 0), 0) AS fwd_blk_rate_avg,
    coalesce(avg(byts) FILTER (NOT fwd), 0) AS bwd_byts_b_avg,
    coalesce(avg(pkts) FILTER (NOT fwd), 0) AS bwd_pkts_b_avg,
    coalesce(sum(byts) FILTER (NOT fwd) / nullif(sum(lasted) FILTER (NOT fwd), 0), 0) AS bwd_blk_rate_avg,
    subflow_fwd_pkts, subflow_bwd_pkts, subflow_fwd_byts, subflow_bwd_byts
FROM subflows LEFT JOIN bulks USING (first_packet_id)
GROUP BY ALL
