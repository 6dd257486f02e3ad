SELECT file_name, column_no, written_name AS column_name,
    CASE
        WHEN bool_and(is_integer) THEN 'integer'
        WHEN bool_and(is_long) THEN 'long'
        WHEN bool_and(is_number) THEN 'double'
        WHEN bool_and(is_time) THEN 'timestamp'
        ELSE 'string'
    END AS data_type,
    true AS is_nullable
FROM {{csv_columns}} LEFT JOIN (FROM {{csv_cells}} WHERE NOT repeats_header) USING (file_name, column_no)
WHERE file_name = (SELECT min(file_name) FROM csv_files WHERE ends_with(file_name, '.csv'))
GROUP BY file_name, column_no, written_name
