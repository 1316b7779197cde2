-- Each streamed order's earliest creation and payment, and their outcome.
WITH times AS (
    SELECT order_id, min(epoch_s) FILTER (event_type = 'create') AS create_s,
           min(epoch_s) FILTER (event_type = 'pay') AS pay_s
    FROM {{ingest_orders}} WHERE event_type IN ('create', 'pay')
    GROUP BY ALL
)
SELECT order_id,
       CASE WHEN create_s IS NULL THEN 'pay_without_create' WHEN pay_s IS NULL THEN 'timeout'
            WHEN pay_s < create_s + 900 THEN 'paid' ELSE 'paid_late' END AS status,
       create_s, pay_s
FROM times
