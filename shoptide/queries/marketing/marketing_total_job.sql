-- Events other than uninstalls per sliding window.
SELECT window_start, window_end, 'app marketing' AS channel, 'total' AS behavior, sum(cnt)::BIGINT AS cnt
FROM {{marketing_by_channel_job}}
GROUP BY window_start, window_end
