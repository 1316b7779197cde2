-- Each streamed transaction's earliest payment and receipt, matched if at most five seconds apart.
WITH p AS (
    SELECT * FROM {{ingest_orders}} WHERE tx_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY epoch_s, seq) = 1
), r AS (
    SELECT * FROM {{ingest_receipts}} WHERE status = 'ok'
    QUALIFY tx_id IS NULL OR row_number() OVER (PARTITION BY tx_id ORDER BY epoch_s, seq) = 1
)
SELECT p.seq AS pay_seq, r.seq AS receipt_seq,
       CASE WHEN p.seq IS NULL THEN 'unmatched_receipt' WHEN r.seq IS NULL THEN 'unmatched_pay' ELSE 'matched' END AS status,
       coalesce(p.tx_id, r.tx_id) AS tx_id, order_id, p.epoch_s AS pay_s, pay_channel, r.epoch_s AS receipt_s
FROM p FULL JOIN r ON p.tx_id = r.tx_id AND abs(r.epoch_s - p.epoch_s) <= 5
