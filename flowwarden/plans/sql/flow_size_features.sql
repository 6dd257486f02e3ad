SELECT first_packet_id,
    coalesce(max(length), 0) AS pkt_len_max,
    coalesce(min(length), 0) AS pkt_len_min,
    coalesce(avg(length), 0) AS pkt_len_mean,
    coalesce(stddev_pop(length), 0) AS pkt_len_std,
    coalesce(var_pop(length), 0) AS pkt_len_var,
    coalesce(max(length) FILTER (fwd), 0) AS fwd_pkt_len_max,
    coalesce(min(length) FILTER (fwd), 0) AS fwd_pkt_len_min,
    coalesce(avg(length) FILTER (fwd), 0) AS fwd_pkt_len_mean,
    coalesce(stddev_pop(length) FILTER (fwd), 0) AS fwd_pkt_len_std,
    coalesce(max(length) FILTER (NOT fwd), 0) AS bwd_pkt_len_max,
    coalesce(min(length) FILTER (NOT fwd), 0) AS bwd_pkt_len_min,
    coalesce(avg(length) FILTER (NOT fwd), 0) AS bwd_pkt_len_mean,
    coalesce(stddev_pop(length) FILTER (NOT fwd), 0) AS bwd_pkt_len_std,
    coalesce(sum(header_len) FILTER (fwd), 0)::BIGINT AS fwd_header_len,
    coalesce(sum(header_len) FILTER (NOT fwd), 0)::BIGINT AS bwd_header_len,
    count(*) FILTER (fwd AND payload_len > 0) AS fwd_act_data_pkts,
    count(*) FILTER (NOT fwd) / count(*) FILTER (fwd) AS down_up_ratio,
    pkt_len_mean AS pkt_size_avg,
    fwd_pkt_len_mean AS fwd_seg_size_avg,
    bwd_pkt_len_mean AS bwd_seg_size_avg,
    coalesce(min(header_len) FILTER (fwd), 0) AS fwd_seg_size_min
FROM {{flow_packets}}
GROUP BY first_packet_id
