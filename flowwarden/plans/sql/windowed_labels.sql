-- The labelled flows that have a time, with their window.
SELECT *, time_bucket(INTERVAL 10 SECOND, "timestamp") AS window_start
FROM labeled_flows
WHERE "timestamp" IS NOT NULL
