-- The orders that are open at each full minute.
SELECT minute_s, count(*) AS open_orders, minute_s - min(create_s) AS oldest_age_s
FROM (SELECT *, (floor(create_s / 60)::BIGINT + unnest(range(16))) * 60 AS minute_s FROM {{order_status_merge}})
WHERE create_s <= minute_s AND minute_s < create_s + 900 AND (pay_s IS NULL OR minute_s < pay_s)
GROUP BY minute_s
