SELECT label, flow_count, label_id,
    coalesce(class_name, 'UNKNOWN') AS dictionary_name, dictionary_name = label AS agrees
FROM (
    SELECT label, count(*) AS flow_count, (row_number() OVER (ORDER BY count(*) DESC, label) - 1)::INTEGER AS label_id
    FROM labeled_flows
    WHERE label IS NOT NULL
    GROUP BY label
) LEFT JOIN {{class_dictionary}} ON label_id = class_id
