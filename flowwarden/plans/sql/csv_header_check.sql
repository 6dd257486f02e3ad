WITH headers AS (
    SELECT file_name, written,
        list_transform(names, lambda name: if(name = 'cwe_flag_count', 'cwr_flag_count', name)) AS found,
        (SELECT list(column_name ORDER BY column_no) FROM {{record_columns}}) AS expected
    FROM {{csv_headers}}
)
SELECT file_name,
    CASE
        WHEN len(written) = 0 THEN 'no_header'
        WHEN written = expected THEN 'ok'
        WHEN found = expected THEN 'renamed'
        WHEN list_sort(found) = list_sort(expected) THEN 'reordered'
        ELSE 'different'
    END AS verdict,
    len(found)::INTEGER AS column_count,
    (82 - len(list_intersect(expected, found)))::INTEGER AS missing_count,
    (len(found) - len(list_intersect(expected, found)))::INTEGER AS extra_count,
    list_filter(range(1, 84), lambda place: found[place] IS DISTINCT FROM expected[place])[1]::INTEGER AS first_mismatch
FROM headers
