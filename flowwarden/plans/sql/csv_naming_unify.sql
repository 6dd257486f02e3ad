WITH chosen AS (
    SELECT * FROM {{csv_columns}}
    QUALIFY row_number() OVER (
        PARTITION BY file_name, plain_name
        ORDER BY regexp_matches(written_name, '[A-Z]') = (plain_name IN ('src_ip', 'dst_ip')), column_no
    ) = 1
), named AS (
    SELECT * FROM chosen JOIN {{csv_cells}} USING (file_name, column_no)
), flows AS (
    SELECT file_name, line_no,
        max(cell) FILTER (plain_name = 'timestamp') AS "timestamp",
        max(cell) FILTER (plain_name = 'src_ip') AS src_ip,
        max(cell) FILTER (plain_name = 'dst_ip') AS dst_ip,
        map_from_entries(list((plain_name, if(is_number AND cell <> 'NaN', try_cast(cell AS DOUBLE), 0)))) AS numbers,
        (SELECT list(feature_name ORDER BY feature_no) FROM {{feature_names}}) AS wanted
    FROM named
    WHERE file_name IN (
        SELECT file_name FROM chosen WHERE plain_name IN ('timestamp', 'src_ip', 'dst_ip')
        GROUP BY ALL HAVING count(*) = 3
    )
    GROUP BY file_name, line_no
)
SELECT file_name, line_no, ts, src_ip, dst_ip,
    list_transform(wanted, lambda name: coalesce(numbers[name], 0)) AS features
FROM {{timed_flows}}
