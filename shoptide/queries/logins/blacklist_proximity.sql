-- A breadth-first search from the blacklisted users over shared login addresses.
WITH RECURSIVE links AS (
    SELECT DISTINCT user_id, ip FROM login_events WHERE user_id IS NOT NULL AND ip <> ''
), reach(user_id, hops, source_user_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, 0::BIGINT, user_id FROM {{ad_blacklist}}
    UNION ALL
    SELECT far.user_id, min(r.hops) + 1, min(r.source_user_id)
    FROM reach r JOIN links near ON near.user_id = r.user_id JOIN links far ON far.ip = near.ip
    WHERE far.user_id NOT IN (SELECT user_id FROM recurring.reach)
    GROUP BY far.user_id
)
SELECT * FROM reach
