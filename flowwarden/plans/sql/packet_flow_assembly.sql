SELECT first_packet_id,
    arg_min(src_ip, place) AS src_ip, arg_min(src_port, place) AS src_port,
    arg_min(dst_ip, place) AS dst_ip, arg_min(dst_port, place) AS dst_port, protocol,
    min(ts) AS flow_start, max(ts) AS flow_end, (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS flow_duration,
    count(*) FILTER (fwd) AS tot_fwd_pkts, count(*) FILTER (NOT fwd) AS tot_bwd_pkts,
    coalesce(sum(length) FILTER (fwd), 0)::BIGINT AS totlen_fwd_pkts,
    coalesce(sum(length) FILTER (NOT fwd), 0)::BIGINT AS totlen_bwd_pkts
FROM {{flow_packets}}
GROUP BY first_packet_id, protocol
