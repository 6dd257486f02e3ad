SELECT first_packet_id,
    count(*) FILTER (tcp_flags & 1 <> 0) AS fin_flag_cnt,
    count(*) FILTER (tcp_flags & 2 <> 0) AS syn_flag_cnt,
    count(*) FILTER (tcp_flags & 4 <> 0) AS rst_flag_cnt,
    count(*) FILTER (tcp_flags & 8 <> 0) AS psh_flag_cnt,
    count(*) FILTER (tcp_flags & 16 <> 0) AS ack_flag_cnt,
    count(*) FILTER (tcp_flags & 32 <> 0) AS urg_flag_cnt,
    count(*) FILTER (tcp_flags & 64 <> 0) AS ece_flag_cnt,
    count(*) FILTER (tcp_flags & 128 <> 0) AS cwr_flag_count,
    count(*) FILTER (fwd AND tcp_flags & 8 <> 0) AS fwd_psh_flags,
    count(*) FILTER (NOT fwd AND tcp_flags & 8 <> 0) AS bwd_psh_flags,
    count(*) FILTER (fwd AND tcp_flags & 32 <> 0) AS fwd_urg_flags,
    count(*) FILTER (NOT fwd AND tcp_flags & 32 <> 0) AS bwd_urg_flags,
    coalesce(first(win ORDER BY place) FILTER (fwd), 0) AS init_fwd_win_byts,
    coalesce(first(win ORDER BY place) FILTER (NOT fwd), 0) AS init_bwd_win_byts
FROM {{flow_packets}}
GROUP BY first_packet_id
