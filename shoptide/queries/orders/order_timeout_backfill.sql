-- Each stored creation with the first payment after it, if that is in time.
WITH steps AS (
    SELECT *, min(epoch_s) FILTER (event_type = 'pay')
              OVER (PARTITION BY order_id ORDER BY epoch_s DESC, seq DESC) AS next_pay_s
    FROM order_events WHERE order_id IS NOT NULL AND epoch_s IS NOT NULL
)
SELECT seq AS create_seq, order_id, if(next_pay_s < epoch_s + 900, 'paid', 'timeout') AS status,
       epoch_s AS create_s, if(next_pay_s < epoch_s + 900, next_pay_s, NULL) AS pay_s
FROM steps
WHERE event_type = 'create'
