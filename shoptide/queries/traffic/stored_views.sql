-- The page views of the typed table that have a time, with their day and the ends of their hour and five minutes.
SELECT *, epoch_ms(epoch_s * 1000)::DATE AS day,
       (floor(epoch_s / 3600)::BIGINT + 1) * 3600 AS hour_end,
       (floor(epoch_s / 300)::BIGINT + 1) * 300 AS first_end
FROM behavior_events
WHERE behavior = 'pv' AND epoch_s IS NOT NULL
