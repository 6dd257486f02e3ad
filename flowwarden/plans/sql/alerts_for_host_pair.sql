SELECT * FROM alert_log WHERE src_ip = '10.0.0.66' AND dst_ip = '192.168.151.210'
