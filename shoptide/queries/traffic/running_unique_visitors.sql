-- Each stored view with the distinct bitmap slots of its hour so far.
SELECT seq, hour_end AS window_end,
       count(DISTINCT user_hash % 536870912) OVER (PARTITION BY hour_end ORDER BY seq) AS uv
FROM {{hashed_views}}
