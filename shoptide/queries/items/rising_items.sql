-- The three items per hour with the greatest gain in views over the hour before.
WITH counts AS (
    SELECT hour_end, item_id, count(*) AS cnt FROM {{stored_views}} WHERE item_id IS NOT NULL GROUP BY ALL
), gains AS (
    SELECT a.hour_end AS window_end, a.item_id, a.cnt, coalesce(b.cnt, 0) AS prev_cnt, a.cnt - prev_cnt AS gain
    FROM counts a LEFT JOIN counts b ON a.item_id = b.item_id AND a.hour_end = b.hour_end + 3600
)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY gain DESC, item_id) AS rank,
       item_id, cnt, prev_cnt, gain
FROM gains
WHERE gain > 0
QUALIFY rank <= 3
