-- Neighbouring stored failures by arrival order and by event order.
WITH attempts AS (
    SELECT * FROM login_events WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
), arrival AS (
    SELECT lag(seq) OVER w AS first_seq, seq AS last_seq, user_id, lag(epoch_s) OVER w AS first_fail_s, epoch_s AS last_fail_s
    FROM attempts WINDOW w AS (PARTITION BY user_id ORDER BY seq)
    QUALIFY event_type = 'fail' AND lag(event_type) OVER w = 'fail' AND last_fail_s < first_fail_s + 2
), timed AS (
    SELECT lag(seq) OVER v AS first_seq, seq AS last_seq, user_id, lag(epoch_s) OVER v AS first_fail_s, epoch_s AS last_fail_s
    FROM attempts WINDOW v AS (PARTITION BY user_id ORDER BY epoch_s, seq)
    QUALIFY event_type = 'fail' AND lag(event_type) OVER v = 'fail' AND last_fail_s < first_fail_s + 3
)
SELECT *, arrival.last_seq IS NOT NULL AS by_arrival, timed.last_seq IS NOT NULL AS by_event_time
FROM arrival FULL JOIN timed USING (first_seq, last_seq, user_id, first_fail_s, last_fail_s)
