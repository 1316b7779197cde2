-- Longest runs of two or more stored failures, each less than two seconds after the last.
WITH marked AS (
    SELECT *, event_type = 'fail' AND lag(event_type) OVER own = 'fail' AND epoch_s - lag(epoch_s) OVER own < 2 AS goes_on
    FROM login_events WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
    WINDOW own AS (PARTITION BY user_id ORDER BY epoch_s, seq)
), labelled AS (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS run FROM marked
)
SELECT first(seq ORDER BY epoch_s, seq) AS first_seq, user_id, min(epoch_s) AS first_fail_s,
       max(epoch_s) AS last_fail_s, count(*) AS fails
FROM labelled
GROUP BY user_id, run
HAVING fails >= 2
