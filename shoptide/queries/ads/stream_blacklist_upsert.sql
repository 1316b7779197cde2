-- The blacklist summed up per user.
SELECT user_id, count(*) AS offences, count(DISTINCT ad_id) AS ads, min(day) AS first_day, max(day) AS last_day,
       sum(click_count - 100)::BIGINT AS dropped_clicks
FROM {{ad_blacklist}}
GROUP BY ALL
