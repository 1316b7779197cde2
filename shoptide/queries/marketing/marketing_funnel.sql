-- Users by the channel of their first click, and how many take each later step in order.
WITH known AS (
    SELECT * FROM marketing_events WHERE epoch_ms IS NOT NULL AND user_id <> '00000000-0000-0000-0000-000000000000'
), clicks AS (
    SELECT user_id, channel, epoch_ms AS since FROM known WHERE behavior = 'CLICK'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY epoch_ms, seq) = 1
), downloads AS (
    SELECT user_id, min(epoch_ms) AS since FROM known JOIN clicks p USING (user_id)
    WHERE behavior = 'DOWNLOAD' AND epoch_ms >= p.since GROUP BY user_id
), installs AS (
    SELECT user_id, min(epoch_ms) AS since FROM known JOIN downloads p USING (user_id)
    WHERE behavior = 'INSTALL' AND epoch_ms >= p.since GROUP BY user_id
), uninstalls AS (
    SELECT user_id, min(epoch_ms) AS since FROM known JOIN installs p USING (user_id)
    WHERE behavior = 'UNINSTALL' AND epoch_ms >= p.since GROUP BY user_id
)
SELECT channel, count(*) AS clicked, count(d.since) AS downloaded, count(i.since) AS installed,
       count(u.since) AS uninstalled
FROM clicks
LEFT JOIN downloads d USING (user_id) LEFT JOIN installs i USING (user_id) LEFT JOIN uninstalls u USING (user_id)
GROUP BY ALL
