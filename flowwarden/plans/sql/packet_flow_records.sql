SELECT first_packet_id, src_ip, dst_ip, src_port, dst_port, protocol, flow_start AS "timestamp",
    flow_duration, flow_byts_s, flow_pkts_s, fwd_pkts_s, bwd_pkts_s,
    COLUMNS('^tot'), COLUMNS('^.wd_pkt_len_'), COLUMNS('^pkt_len_'),
    fwd_header_len, bwd_header_len, fwd_seg_size_min, fwd_act_data_pkts,
    flow_iat_mean, flow_iat_max, flow_iat_min, flow_iat_std, COLUMNS('^.wd_iat_'),
    COLUMNS('_flags$'), COLUMNS('_flag_cnt$'),
    down_up_ratio, pkt_size_avg, init_fwd_win_byts, init_bwd_win_byts,
    COLUMNS('^(active|idle)_(max|min|mean|std)$'), COLUMNS('_b_avg$'), COLUMNS('_blk_rate_avg$'),
    fwd_seg_size_avg, bwd_seg_size_avg, cwr_flag_count, COLUMNS('^subflow_')
FROM {{packet_flow_assembly}}
JOIN {{flow_size_features}} USING (first_packet_id)
JOIN {{flow_timing_features}} USING (first_packet_id)
JOIN {{flow_flag_features}} USING (first_packet_id)
JOIN {{flow_active_idle_features}} USING (first_packet_id)
JOIN {{flow_bulk_subflow_features}} USING (first_packet_id)
