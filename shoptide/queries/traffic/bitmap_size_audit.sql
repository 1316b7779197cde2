-- Distinct slots against distinct users, per hour and bitmap size.
SELECT hour_end AS window_end, bits, count(DISTINCT user_hash % bits) AS slots,
       count(DISTINCT user_id) AS uv, uv - slots AS lost
FROM (SELECT *, unnest([64, 4096, 1048576, 536870912])::BIGINT AS bits FROM {{hashed_views}})
GROUP BY hour_end, bits
