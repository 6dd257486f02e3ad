SELECT captures.file_name, captures.file_name[:-6] || '.csv' AS csv_name,
    if(outputs.file_name IS NULL, 'missing', 'empty') AS reason, captures.modified_at,
    row_number() OVER (ORDER BY captures.modified_at DESC, captures.file_name) AS queue_no
FROM capture_files AS captures
LEFT JOIN csv_files AS outputs ON outputs.file_name = captures.file_name[:-6] || '.csv'
WHERE ends_with(captures.file_name, '.pcap') AND coalesce(outputs.content, '') = ''
