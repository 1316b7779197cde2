-- Both levels of the sliding counts, each row with its share of the window.
SELECT window_end, 'detail' AS level, channel, behavior, cnt, cnt / sum(cnt) OVER (PARTITION BY window_end) AS share
FROM {{marketing_by_channel_job}}
UNION ALL
SELECT window_end, 'total', channel, behavior, cnt, 1 FROM {{marketing_total_job}}
