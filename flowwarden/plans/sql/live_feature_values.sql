-- One row per live flow and feature, with the value as delivered and as cleaned.
SELECT flow_id, feature_no, feature_name, raw, if(raw IS NULL OR isnan(raw), 0, raw) AS cleaned
FROM (
    FROM (
        SELECT flow_id, COLUMNS(* EXCLUDE (flow_id, arrived_at, src_ip, dst_ip, "timestamp"))::DOUBLE,
            NULL::DOUBLE AS cwe_flag_count
        FROM flows
    ) UNPIVOT INCLUDE NULLS (raw FOR feature_name IN (COLUMNS(* EXCLUDE (flow_id))))
) JOIN {{feature_names}} USING (feature_name)
