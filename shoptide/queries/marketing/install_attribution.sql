-- Each install with its known user's last click of the day before it.
WITH once AS (
    SELECT DISTINCT *, nullif(user_id, '00000000-0000-0000-0000-000000000000') AS known_user
    FROM marketing_events WHERE epoch_ms IS NOT NULL
)
SELECT i.seq AS install_seq, i.user_id, i.epoch_ms AS install_ms,
       CASE WHEN c.seq IS NOT NULL THEN 'attributed' WHEN i.known_user IS NOT NULL THEN 'organic'
            ELSE 'unknown_user' END AS status,
       c.channel AS click_channel, i.epoch_ms - c.epoch_ms AS lag_ms
FROM (FROM once WHERE behavior = 'INSTALL') i
LEFT JOIN (FROM once WHERE behavior = 'CLICK') c
  ON c.known_user = i.known_user AND c.epoch_ms BETWEEN i.epoch_ms - 86400000 AND i.epoch_ms
QUALIFY row_number() OVER (PARTITION BY i.seq ORDER BY c.epoch_ms DESC, c.seq DESC) = 1
