-- Views and distinct users per hour, per day and overall.
WITH views AS {{stored_views}}
SELECT *, pv / nullif(uv, 0) AS views_per_visitor
FROM (
    SELECT 'hour' AS level, hour_end - 3600 AS period_start, count(*) AS pv, count(DISTINCT user_id) AS uv
    FROM views GROUP BY hour_end
    UNION ALL SELECT 'day', epoch(day)::BIGINT, count(*), count(DISTINCT user_id) FROM views GROUP BY day
    UNION ALL SELECT 'all', NULL, count(*), count(DISTINCT user_id) FROM views
)
