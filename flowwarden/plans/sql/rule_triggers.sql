-- The rules by priority: the measure that each tests, and the setting and default of its threshold.
SELECT * FROM (VALUES
    (1, 'Heartbleed', 14, 'heartbleed_votes', 'hb_votes', 1),
    (2, 'Infiltration', 13, 'infiltration_votes', 'infl_votes', 2),
    (3, 'Web_Attack_SQL_Injection', 12, 'web_sql_votes', 'web_votes', 5),
    (4, 'Web_Attack_XSS', 11, 'web_xss_votes', 'web_votes', 5),
    (5, 'Web_Attack_Brute_Force', 10, 'web_bf_votes', 'web_votes', 5),
    (6, 'Bot', 9, 'bot_votes', 'bot_votes', 5),
    (7, 'PortScan', 2, 'unique_dst_ports', 'portscan_ports', 50),
    (8, 'DoS_HighRate', 1, 'flow_count', 'dos_flows', 200),
    (8, 'DoS_HighRate', 1, 'pkt_count', 'dos_pkts', 1000)
) AS triggers (priority, rule_name, rule_id, measure, setting, default_threshold)
