-- Stored payments and receipts of one transaction at most five seconds apart.
SELECT p.seq AS pay_seq, r.seq AS receipt_seq, tx_id, order_id, p.epoch_s AS pay_s, pay_channel, r.epoch_s AS receipt_s
FROM order_events p JOIN receipts r USING (tx_id)
WHERE tx_id <> '' AND abs(r.epoch_s - p.epoch_s) <= 5
