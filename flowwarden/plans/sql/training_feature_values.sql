-- One row per usable labelled flow and feature, with the cleaned value.
SELECT record_id, feature_no, feature_name, if(raw IS NULL OR isnan(raw), 0, raw) AS cleaned
FROM (
    FROM (
        SELECT record_id, COLUMNS(* EXCLUDE (record_id, label, src_ip, dst_ip, "timestamp"))::DOUBLE,
            NULL::DOUBLE AS cwe_flag_count
        FROM labeled_flows
        WHERE label IN (SELECT class_name FROM {{class_dictionary}})
    ) UNPIVOT INCLUDE NULLS (raw FOR feature_name IN (COLUMNS(* EXCLUDE (record_id))))
) JOIN {{feature_names}} USING (feature_name)
QUALIFY NOT bool_or(isinf(cleaned)) OVER (PARTITION BY record_id)
