-- One row per measure of each window of labelled flows that has both addresses.
SELECT window_start, src_ip, dst_ip, measure, amount
FROM {{window_measures}}
UNPIVOT (amount FOR measure IN (COLUMNS(* EXCLUDE (window_start, window_end, src_ip, dst_ip))))
WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL
