-- Connected components of users and the addresses they failed from. Only a user who is the smallest
-- on all their addresses can be the smallest of a ring, so the search starts from those.
WITH RECURSIVE links AS (
    SELECT DISTINCT user_id, ip, min(user_id) OVER (PARTITION BY ip) AS smallest
    FROM login_events WHERE event_type = 'fail' AND user_id IS NOT NULL AND ip <> ''
), edges AS (
    SELECT user_id AS a, smallest AS b FROM links UNION SELECT smallest, user_id FROM links
), reach(origin, user_id) AS (
    SELECT user_id, user_id FROM links GROUP BY user_id HAVING min(smallest) = user_id
    UNION
    SELECT origin, b FROM reach JOIN edges ON a = user_id WHERE b > origin
), members AS (
    SELECT user_id, min(origin) AS ring_id FROM reach GROUP BY ALL
), rings AS (
    SELECT ring_id, count(DISTINCT user_id) AS ring_users, count(DISTINCT ip) AS ring_addresses
    FROM members JOIN links USING (user_id) GROUP BY ALL
)
SELECT user_id, ring_id, ring_users, ring_addresses FROM members JOIN rings USING (ring_id)
