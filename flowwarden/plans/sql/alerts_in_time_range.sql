SELECT * FROM alert_log WHERE window_start >= TIMESTAMP '2025-03-01' AND window_end <= TIMESTAMP '2025-03-08'
