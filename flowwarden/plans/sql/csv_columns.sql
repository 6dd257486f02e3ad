-- One row per header cell of each CSV file.
SELECT file_name, generate_subscripts(written, 1)::INTEGER AS column_no,
    unnest(written) AS written_name, unnest(names) AS plain_name
FROM {{csv_headers}}
