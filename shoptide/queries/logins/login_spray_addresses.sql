-- Addresses that fail on five or more accounts in a sliding ten minutes.
SELECT window_end, ip, count(DISTINCT user_id) FILTER (event_type = 'fail') AS failed_users,
       count(*) FILTER (event_type = 'fail') AS fails, count(*) FILTER (event_type = 'success') AS successes
FROM (
    SELECT *, (floor(epoch_s / 300)::BIGINT + unnest([1, 2])) * 300 AS window_end
    FROM login_events WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL AND ip <> ''
)
GROUP BY ALL
HAVING failed_users >= 5
