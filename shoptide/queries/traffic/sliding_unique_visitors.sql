-- Views and distinct users per sliding window.
SELECT window_end, count(*) AS pv, count(DISTINCT user_id) AS uv FROM {{views_in_sliding_hours}} GROUP BY ALL
