WITH stored AS (
    SELECT column_no, column_name,
        CASE
            WHEN regexp_matches(column_name, '^(bwd_pkt_len_mean|bwd_iat_|active_|idle_|bwd_.*_avg)') THEN 'integer'
            ELSE column_type
        END AS stored_type
    FROM {{record_columns}}
    WHERE column_type <> 'varchar'
)
SELECT column_name, stored_type, count(cell) AS filled_cells, count(*) FILTER (lost) AS lost_cells,
    count(*) FILTER (lost AND is_number) AS recoverable_cells, count(DISTINCT file_name) FILTER (lost) AS files_affected
FROM (
    SELECT *, NOT if(stored_type = 'integer', is_integer, is_number) AS lost
    FROM stored LEFT JOIN {{csv_cells}} USING (column_no)
)
GROUP BY ALL
