-- Each CSV file's non-empty lines, and the cells of its header as written and as plain names.
SELECT file_name, content, lines, lines[1] AS header_line,
    coalesce(string_split(lines[1], ','), []) AS written,
    coalesce(
        string_split(translate(lines[1], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ /', 'abcdefghijklmnopqrstuvwxyz__'), ','), []
    ) AS names
FROM (SELECT *, list_filter(regexp_split_to_array(content, '\r?\n'), lambda line: line <> '') AS lines FROM csv_files)
