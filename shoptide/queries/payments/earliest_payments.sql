-- The earliest stored order event of each transaction.
SELECT tx_id, order_id, epoch_s AS pay_s
FROM order_events
WHERE tx_id <> '' AND epoch_s IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY epoch_s, seq) = 1
