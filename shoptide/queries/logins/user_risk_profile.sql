-- Users with click offences or login alerts, and their views and purchases.
WITH fraud AS (
    SELECT user_id, count(*) AS n FROM {{ad_blacklist}} GROUP BY ALL
), alerts AS (
    SELECT user_id, count(*) AS n FROM {{login_alerts_backfill}} WHERE by_event_time GROUP BY ALL
), activity AS (
    SELECT user_id, count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS buys
    FROM behavior_events WHERE epoch_s IS NOT NULL GROUP BY ALL
)
SELECT user_id, coalesce(fraud.n, 0) AS ad_offences, coalesce(alerts.n, 0) AS login_alerts,
       coalesce(activity.views, 0) AS views, coalesce(activity.buys, 0) AS buys
FROM fraud FULL JOIN alerts USING (user_id) LEFT JOIN activity USING (user_id)
