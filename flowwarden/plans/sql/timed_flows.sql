-- The flows that have an event time, with that time as ts.
SELECT * FROM (
    SELECT * EXCLUDE (written),
        CASE
            WHEN regexp_full_match(written, '\d\d/\d\d/\d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                THEN try_strptime(written, '%d/%m/%Y %H:%M:%S')
            WHEN regexp_full_match(
                written,
                '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?'
            )
                THEN try_cast(regexp_replace(written, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                    - coalesce(
                        try_cast(ltrim(regexp_extract(written, '[+-]\d\d:\d\d$'), '+') || ':00' AS INTERVAL),
                        INTERVAL 0 HOUR
                    )
        END AS ts
    FROM (SELECT *, trim("timestamp", ' ') AS written FROM flows)
)
WHERE ts IS NOT NULL
