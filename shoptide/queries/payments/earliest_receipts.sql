-- The earliest stored receipt of each transaction.
SELECT tx_id, pay_channel, epoch_s AS receipt_s
FROM receipts
WHERE tx_id <> '' AND epoch_s IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY epoch_s, seq) = 1
