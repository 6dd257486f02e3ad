-- The non-empty cells of all data lines, with the types that each fits.
SELECT *,
    regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS INTEGER) IS NOT NULL AS is_integer,
    regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL AS is_long,
    regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity') AS is_number,
    regexp_full_match(
        cell, ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)? *'
    ) AND try_cast(trim(cell)[:10] AS DATE) IS NOT NULL AS is_time
FROM (
    SELECT file_name, line_no, repeats_header, unnest(cells) AS cell, generate_subscripts(cells, 1) AS column_no
    FROM {{csv_lines}}
)
WHERE cell <> ''
