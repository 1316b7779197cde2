-- Outcomes and exact wait percentiles per hour of creation.
WITH hours AS (
    SELECT (floor(create_s / 3600)::BIGINT + 1) * 3600 AS window_end, count(*) AS created,
           count(*) FILTER (status = 'paid') AS paid, count(*) FILTER (status = 'paid_late') AS paid_late,
           count(*) FILTER (status = 'timeout') AS unpaid,
           list_sort(list(pay_s - create_s) FILTER (pay_s IS NOT NULL)) AS waits
    FROM {{order_status_merge}} WHERE create_s IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (waits), waits[(len(waits) * 50 + 99) // 100] AS median_wait_s,
       waits[(len(waits) * 95 + 99) // 100] AS p95_wait_s
FROM hours
