SELECT * FROM alert_log WHERE rule_attack_name = 'PortScan'
