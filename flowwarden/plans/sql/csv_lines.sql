-- The data lines of all CSV files, split into cells.
SELECT file_name, line_no::INTEGER AS line_no, written, names, string_split(line, ',') AS cells,
    line = header_line AS repeats_header
FROM (
    SELECT file_name, header_line, written, names, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_no
    FROM {{csv_headers}}
)
WHERE line_no > 0
