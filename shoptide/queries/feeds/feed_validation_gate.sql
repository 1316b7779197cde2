-- One verdict per raw feed, also for an empty one.
WITH judged AS (
    SELECT 'behavior_lines' AS feed, seq, line, status, epoch_s FROM behavior_lines JOIN {{ingest_behavior}} USING (seq)
    UNION ALL SELECT 'access_lines', seq, line, status, epoch_s FROM access_lines JOIN {{ingest_access_log}} USING (seq)
    UNION ALL SELECT 'ad_click_lines', seq, line, status, epoch_s FROM ad_click_lines JOIN {{ingest_ad_clicks}} USING (seq)
    UNION ALL SELECT 'login_lines', seq, line, status, epoch_s FROM login_lines JOIN {{ingest_logins}} USING (seq)
    UNION ALL SELECT 'order_lines', seq, line, status, epoch_s FROM order_lines JOIN {{ingest_orders}} USING (seq)
    UNION ALL SELECT 'receipt_lines', seq, line, status, epoch_s FROM receipt_lines JOIN {{ingest_receipts}} USING (seq)
), feeds AS (
    SELECT unnest(['behavior_lines', 'access_lines', 'ad_click_lines', 'login_lines', 'order_lines', 'receipt_lines']) AS feed
)
SELECT feed,
       count(*) FILTER (status = 'ok') AS accepted,
       count(*) FILTER (status <> 'ok') AS rejected,
       count(line) - count(DISTINCT line) AS repeated,
       min(seq) FILTER (status <> 'ok') AS first_rejected_seq,
       min(epoch_s) AS first_s,
       max(epoch_s) AS last_s,
       rejected = 0 AS passed
FROM feeds LEFT JOIN judged USING (feed)
GROUP BY feed
