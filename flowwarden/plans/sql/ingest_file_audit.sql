SELECT file_name,
    CASE WHEN content IS NULL THEN 'unreadable' WHEN len(lines) = 0 THEN 'empty' WHEN len(lines) = 1 THEN 'header_only'
        ELSE 'ok' END AS outcome,
    strlen(content) AS byte_count,
    coalesce(len(lines[2:]), 0) AS row_count,
    coalesce(len(list_filter(lines, lambda line: len(string_split(line, ',')) <> len(written))), 0) AS ragged_rows
FROM {{csv_headers}}
