SELECT plain_name AS column_name,
    CASE
        WHEN bool_and(is_integer) THEN 'integer'
        WHEN bool_and(is_long) THEN 'long'
        WHEN bool_and(is_number) THEN 'double'
        WHEN bool_and(is_time) THEN 'timestamp'
        ELSE 'string'
    END AS data_type,
    count(DISTINCT file_name) AS file_count, count(cell) AS filled_cells, count(*) FILTER (is_number) AS numeric_cells
FROM {{csv_columns}} LEFT JOIN (FROM {{csv_cells}} WHERE NOT repeats_header) USING (file_name, column_no)
WHERE ends_with(file_name, '.csv')
GROUP BY plain_name
