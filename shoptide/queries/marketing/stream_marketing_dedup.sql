-- Distinct records other than uninstalls per hour, channel and behavior.
SELECT (floor(epoch_ms / 3600000)::BIGINT + 1) * 3600 AS window_end, channel, behavior, count(DISTINCT seq) AS cnt
FROM marketing_events
WHERE epoch_ms IS NOT NULL AND behavior IS DISTINCT FROM 'UNINSTALL'
GROUP BY ALL
