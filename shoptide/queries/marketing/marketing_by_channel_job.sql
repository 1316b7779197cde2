-- Events other than uninstalls per sliding window, channel and behavior.
SELECT window_end - 3600 AS window_start, window_end, channel, behavior, count(*) AS cnt
FROM (
    SELECT *, (floor(epoch_ms / 10000)::BIGINT + unnest(range(1, 361))) * 10 AS window_end
    FROM marketing_events WHERE epoch_ms IS NOT NULL AND behavior IS DISTINCT FROM 'UNINSTALL'
)
GROUP BY ALL
