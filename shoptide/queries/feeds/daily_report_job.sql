-- Per day with any accepted line: traffic, capped clicks, login alerts, orders and transactions.
WITH facts AS (
    SELECT epoch_s, if(behavior = 'pv', 'view', '') AS kind, user_id FROM {{ingest_behavior}}
    UNION ALL SELECT epoch_s, 'request', NULL FROM {{ingest_access_log}}
    UNION ALL SELECT epoch_s, if(row_number() OVER own <= 100, 'passed', 'dropped'), NULL
              FROM {{ingest_ad_clicks}}
              WINDOW own AS (PARTITION BY user_id, ad_id, epoch_s // 86400 ORDER BY seq)
    UNION ALL SELECT epoch_s, '', NULL FROM {{ingest_logins}}
    UNION ALL SELECT epoch_s, '', NULL FROM {{ingest_orders}}
    UNION ALL SELECT epoch_s, '', NULL FROM {{ingest_receipts}}
    UNION ALL SELECT last_fail_s, 'alert', NULL FROM {{login_fail_pattern_job}}
    UNION ALL SELECT coalesce(create_s, pay_s), if(status = 'paid', 'paid', 'problem'), NULL
              FROM {{order_pay_status_job}}
    UNION ALL SELECT coalesce(pay_s, receipt_s), if(status = 'matched', 'matched', 'unmatched'), NULL
              FROM {{tx_reconcile_job}}
)
SELECT epoch_ms(epoch_s * 1000)::DATE AS day,
       count(*) FILTER (kind = 'view') AS pv, count(DISTINCT user_id) FILTER (kind = 'view') AS uv,
       count(*) FILTER (kind = 'request') AS requests,
       count(*) FILTER (kind = 'passed') AS passed_clicks,
       count(*) FILTER (kind = 'dropped') AS dropped_clicks,
       count(*) FILTER (kind = 'alert') AS login_alerts,
       count(*) FILTER (kind = 'paid') AS paid_orders,
       count(*) FILTER (kind = 'problem') AS problem_orders,
       count(*) FILTER (kind = 'matched') AS matched_txs,
       count(*) FILTER (kind = 'unmatched') AS unmatched_txs
FROM facts WHERE epoch_s IS NOT NULL
GROUP BY ALL
