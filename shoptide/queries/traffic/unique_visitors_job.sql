-- Distinct users per hour.
SELECT hour_end AS window_end, count(DISTINCT user_id) AS uv FROM {{streamed_views}} GROUP BY ALL
