WITH RECURSIVE links AS (
    SELECT src_ip AS host_ip, dst_ip AS neighbour, true AS attacks FROM alert_log
    UNION
    SELECT dst_ip, src_ip, false FROM alert_log
), reached AS (
    -- Only a host without a lesser neighbour can be the first of its campaign.
    SELECT host_ip, host_ip AS origin FROM links GROUP BY host_ip HAVING host_ip <= min(neighbour)
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (host_ip) WHERE neighbour > origin
), members AS (
    SELECT host_ip, min(origin) AS campaign_id FROM reached GROUP BY host_ip
), roles AS (
    SELECT host_ip,
        CASE WHEN bool_and(attacks) THEN 'attacker' WHEN bool_or(attacks) THEN 'both' ELSE 'target' END AS host_role
    FROM links
    GROUP BY host_ip
), alerts AS (
    SELECT campaign_id, count(DISTINCT (window_start, src_ip, dst_ip)) AS alert_count
    FROM alert_log JOIN members ON src_ip = host_ip
    GROUP BY campaign_id
)
SELECT host_ip, campaign_id, host_role, count(*) OVER (PARTITION BY campaign_id) AS host_count, alert_count
FROM members JOIN roles USING (host_ip) JOIN alerts USING (campaign_id)
