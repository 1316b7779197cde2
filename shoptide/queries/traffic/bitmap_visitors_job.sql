-- Distinct bitmap slots per hour.
SELECT hour_end AS window_end, count(DISTINCT user_hash % 536870912) AS uv FROM {{streamed_views}} GROUP BY ALL
