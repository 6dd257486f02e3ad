-- The 82 record columns with their places and types, taken from the flows table.
SELECT row_number() OVER () AS column_no, column_name, lower(column_type) AS column_type
FROM (DESCRIBE SELECT * EXCLUDE (flow_id, arrived_at) FROM flows)
