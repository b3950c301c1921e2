-- Users grouped by the least user that they can reach over shared addresses.
WITH RECURSIVE sightings AS (
    SELECT DISTINCT user_id, ip FROM login_log WHERE event_type = 'fail' AND user_id IS NOT NULL AND ip != ''
), reached(user_id, group_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM sightings
    UNION ALL
    SELECT s.user_id, min(offers.group_id)
    FROM (SELECT ip, min(group_id) AS group_id FROM reached JOIN sightings USING (user_id) GROUP BY ip) offers
    JOIN sightings s USING (ip)
    JOIN recurring.reached known ON known.user_id = s.user_id AND offers.group_id < known.group_id
    GROUP BY s.user_id
), sizes AS (
    SELECT group_id, count(DISTINCT user_id) AS user_cnt, count(DISTINCT ip) AS ip_cnt
    FROM reached JOIN sightings USING (user_id)
    GROUP BY group_id
)
SELECT user_id, group_id, user_cnt, ip_cnt
FROM reached JOIN sizes USING (group_id)
