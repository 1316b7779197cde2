-- Hourly views and visitors, with and without the users on that day's blacklist.
WITH views AS (
    SELECT *, NOT EXISTS (FROM {{ad_blacklist}} b WHERE b.user_id = v.user_id AND b.day = v.day) AS clean
    FROM {{stored_views}} v
)
SELECT hour_end AS window_end, count(*) AS pv, count(DISTINCT user_id) AS uv,
       count(*) FILTER (clean) AS clean_pv, count(DISTINCT user_id) FILTER (clean) AS clean_uv
FROM views
GROUP BY ALL
