-- Each order with its first payment's transaction and that transaction's first receipt.
WITH first_pays AS (
    SELECT order_id, nullif(tx_id, '') AS tx_id FROM order_events WHERE event_type = 'pay' AND epoch_s IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY epoch_s, seq) = 1
)
SELECT order_id, status,
       CASE WHEN pay_s IS NULL THEN 'no_payment' WHEN receipt_s IS NULL THEN 'no_receipt'
            WHEN abs(receipt_s - pay_s) <= 5 THEN 'settled' ELSE 'out_of_tolerance' END AS settlement,
       create_s, pay_s, tx_id, pay_channel, receipt_s
FROM {{order_status_merge}} LEFT JOIN first_pays USING (order_id) LEFT JOIN {{earliest_receipts}} USING (tx_id)
