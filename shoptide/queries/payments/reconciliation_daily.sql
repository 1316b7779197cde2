-- Cases per day, status and channel under the five-second tolerance.
SELECT epoch_ms(coalesce(pay_s, receipt_s) * 1000)::DATE AS day,
       CASE WHEN pay_s IS NULL THEN 'unmatched_receipt' WHEN receipt_s IS NULL THEN 'unmatched_pay' ELSE 'matched' END AS status,
       pay_channel, count(*) AS cases, avg(receipt_s - pay_s) AS mean_lag_s
FROM {{earliest_payments}} p FULL JOIN {{earliest_receipts}} r ON p.tx_id = r.tx_id AND abs(receipt_s - pay_s) <= 5
GROUP BY ALL
