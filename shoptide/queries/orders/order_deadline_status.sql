-- Each created order as it stands at its deadline.
SELECT order_id, create_s, create_s + 900 AS deadline_s, if(pay_s < create_s + 900, 'paid', 'timeout') AS status
FROM {{order_status_merge}}
WHERE create_s IS NOT NULL
