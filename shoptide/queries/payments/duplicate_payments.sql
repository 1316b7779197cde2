-- Links between orders and transactions that are not one to one.
SELECT order_id, tx_id, count(*) OVER (PARTITION BY order_id) AS order_txs,
       count(*) OVER (PARTITION BY tx_id) AS tx_orders, first_pay_s
FROM (
    SELECT order_id, tx_id, min(epoch_s) AS first_pay_s
    FROM order_events WHERE event_type = 'pay' AND order_id IS NOT NULL AND epoch_s IS NOT NULL AND tx_id <> ''
    GROUP BY ALL
)
QUALIFY order_txs > 1 OR tx_orders > 1
