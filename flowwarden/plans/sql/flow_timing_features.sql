SELECT first_packet_id,
    coalesce(sum(length) / nullif(sum(gap), 0), 0) AS flow_byts_s,
    coalesce(count(*) / nullif(sum(gap), 0), 0) AS flow_pkts_s,
    coalesce(count(*) FILTER (fwd) / nullif(sum(gap), 0), 0) AS fwd_pkts_s,
    coalesce(count(*) FILTER (NOT fwd) / nullif(sum(gap), 0), 0) AS bwd_pkts_s,
    coalesce(max(gap), 0) AS flow_iat_max,
    coalesce(min(gap), 0) AS flow_iat_min,
    coalesce(avg(gap), 0) AS flow_iat_mean,
    coalesce(stddev_pop(gap), 0) AS flow_iat_std,
    coalesce(sum(side_gap) FILTER (fwd), 0) AS fwd_iat_tot,
    coalesce(max(side_gap) FILTER (fwd), 0) AS fwd_iat_max,
    coalesce(min(side_gap) FILTER (fwd), 0) AS fwd_iat_min,
    coalesce(avg(side_gap) FILTER (fwd), 0) AS fwd_iat_mean,
    coalesce(stddev_pop(side_gap) FILTER (fwd), 0) AS fwd_iat_std,
    coalesce(sum(side_gap) FILTER (NOT fwd), 0) AS bwd_iat_tot,
    coalesce(max(side_gap) FILTER (NOT fwd), 0) AS bwd_iat_max,
    coalesce(min(side_gap) FILTER (NOT fwd), 0) AS bwd_iat_min,
    coalesce(avg(side_gap) FILTER (NOT fwd), 0) AS bwd_iat_mean,
    coalesce(stddev_pop(side_gap) FILTER (NOT fwd), 0) AS bwd_iat_std
FROM {{flow_packets}}
GROUP BY first_packet_id
