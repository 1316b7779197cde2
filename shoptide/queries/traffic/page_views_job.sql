-- Page views per hour.
SELECT hour_end AS window_end, count(*) AS pv FROM {{streamed_views}} GROUP BY ALL
