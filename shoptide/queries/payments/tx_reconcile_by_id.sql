-- Stored transactions matched on the id alone.
SELECT tx_id,
       CASE WHEN pay_s IS NULL THEN 'unmatched_receipt' WHEN receipt_s IS NULL THEN 'unmatched_pay' ELSE 'matched' END AS status,
       order_id, pay_s, pay_channel, receipt_s, receipt_s - pay_s AS lag_s
FROM {{earliest_payments}} FULL JOIN {{earliest_receipts}} USING (tx_id)
