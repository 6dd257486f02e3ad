SELECT flow_id, ts, if(contains("timestamp", '/'), 'day_first', 'year_first') AS time_layout
FROM {{timed_flows}}
