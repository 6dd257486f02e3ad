SELECT * FROM {{rule_alerts}}
