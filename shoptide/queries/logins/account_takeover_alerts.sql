-- First successes from an address that end a run of three or more failures within a minute.
WITH attempts AS (
    SELECT *,
           count(*) FILTER (event_type IS DISTINCT FROM 'fail')
               OVER (PARTITION BY user_id ORDER BY epoch_s DESC, seq DESC) AS stretch,
           row_number() OVER (PARTITION BY user_id, ip, event_type ORDER BY epoch_s, seq) AS nth_from_address
    FROM login_events WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
), runs AS (
    SELECT user_id, stretch, count(*) AS fails, min(epoch_s) AS first_fail_s, max(epoch_s) AS last_fail_s
    FROM attempts WHERE event_type = 'fail' GROUP BY ALL
)
SELECT seq AS success_seq, user_id, ip, epoch_s AS success_s, fails, first_fail_s
FROM attempts JOIN runs USING (user_id, stretch)
WHERE event_type = 'success' AND ip <> '' AND nth_from_address = 1 AND fails >= 3 AND epoch_s - last_fail_s < 60
