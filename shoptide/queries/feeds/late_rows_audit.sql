-- Per feed and day, how far rows lag behind the newest row that arrived before them.
WITH arrivals AS (
    SELECT 'behavior_events' AS feed, 0 AS wait, seq, epoch_s FROM behavior_events
    UNION ALL SELECT 'ad_clicks', 0, seq, epoch_s FROM ad_clicks
    UNION ALL SELECT 'login_events', 5, seq, epoch_s FROM login_events
    UNION ALL SELECT 'order_events', 0, seq, epoch_s FROM order_events
    UNION ALL SELECT 'receipts', 0, seq, epoch_s FROM receipts
), lags AS (
    SELECT *, max(epoch_s) OVER (PARTITION BY feed ORDER BY seq) - epoch_s AS lag_s
    FROM arrivals WHERE epoch_s IS NOT NULL
)
SELECT feed, epoch_ms(epoch_s * 1000)::DATE AS day, count(*) AS row_count,
       count(*) FILTER (lag_s > 0) AS out_of_order, count(*) FILTER (lag_s > wait) AS late, max(lag_s) AS max_lag_s
FROM lags
GROUP BY ALL
