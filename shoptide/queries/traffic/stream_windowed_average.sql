-- The mean of the finite values per sliding window and event type.
WITH measured AS (
    SELECT *, (floor(epoch_us(ts) / 300000000)::BIGINT + 1) * 300 AS first_end
    FROM events WHERE ts IS NOT NULL AND isfinite(value)
)
SELECT window_end, event_type, count(*) AS cnt, avg(value) AS mean_value
FROM (SELECT *, unnest(range(first_end, first_end + 3600, 300)) AS window_end FROM measured)
GROUP BY ALL
