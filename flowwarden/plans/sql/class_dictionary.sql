-- The 16 classes and their ids.
SELECT class_name, place - 1 AS class_id
FROM unnest(
    [
        'BENIGN', 'DoS_Hulk', 'PortScan', 'DDoS', 'DoS_GoldenEye', 'FTP_Patator', 'SSH_Patator', 'DoS_slowloris',
        'DoS_Slowhttptest', 'Bot', 'Web_Attack_Brute_Force', 'Web_Attack_XSS', 'Web_Attack_SQL_Injection',
        'Infiltration', 'Heartbleed', 'DoS_UDP_Flood'
    ]
) WITH ORDINALITY AS classes (class_name, place)
