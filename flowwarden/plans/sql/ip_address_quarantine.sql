WITH addresses AS (
    SELECT DISTINCT unnest([src_ip, dst_ip]) AS address,
        '(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(\.(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)){3}' AS dotted
    FROM flows
), hexadecimal AS (
    -- Without its zone, and with a dotted end written as two groups.
    SELECT *, regexp_replace(regexp_replace(address, '%[^%/]+$', ''), ':' || dotted || '$', ':0:0') AS bare,
        '(?i)([0-9a-f]{1,4}(:[0-9a-f]{1,4})*)?' AS group_run,
        len(regexp_extract_all(bare, '[^:]+')) AS group_count
    FROM addresses
), kinds AS (
    SELECT address,
        CASE
            WHEN address IS NULL THEN 'missing'
            WHEN regexp_full_match(address, dotted) THEN 'ipv4'
            WHEN regexp_full_match(bare, group_run) AND group_count = 8 THEN 'ipv6'
            WHEN regexp_full_match(bare, group_run || '::' || group_run) AND group_count < 8 THEN 'ipv6'
            ELSE 'invalid'
        END AS kind
    FROM hexadecimal
)
SELECT flow_id, src.kind AS src_kind, dst.kind AS dst_kind,
    NOT (src.kind LIKE 'ipv_' AND dst.kind LIKE 'ipv_') AS quarantined
FROM flows
JOIN kinds AS src ON src.address IS NOT DISTINCT FROM src_ip
JOIN kinds AS dst ON dst.address IS NOT DISTINCT FROM dst_ip
