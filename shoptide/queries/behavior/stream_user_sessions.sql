-- Each user's events, cut at every silence of more than half an hour.
WITH marked AS (
    SELECT *, coalesce(epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s) > 1800, true) AS starts
    FROM behavior_events WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
), labelled AS (
    SELECT *, max(if(starts, epoch_s, NULL)) OVER (PARTITION BY user_id ORDER BY epoch_s) AS start_s FROM marked
)
SELECT user_id, start_s, max(epoch_s) AS end_s, count(*) AS event_count,
       count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS buys
FROM labelled
GROUP BY ALL
