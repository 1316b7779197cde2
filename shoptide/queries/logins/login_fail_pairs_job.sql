-- Failures that arrive right after another and are not two seconds or more newer.
SELECT seq AS last_seq, user_id, lag(epoch_s) OVER own AS first_fail_s, epoch_s AS last_fail_s,
       'Two failed logins in quick succession' AS message
FROM {{ingest_logins}}
WHERE status = 'ok'
WINDOW own AS (PARTITION BY user_id ORDER BY seq)
QUALIFY event_type = 'fail' AND lag(event_type) OVER own = 'fail' AND last_fail_s < first_fail_s + 2
