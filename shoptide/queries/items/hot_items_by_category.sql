-- The three most viewed items per hour and category, with their share of its views.
WITH counts AS (
    SELECT hour_end AS window_end, category_id, item_id, count(*) AS cnt
    FROM {{stored_views}} WHERE item_id IS NOT NULL GROUP BY ALL
)
SELECT window_end, category_id,
       row_number() OVER (PARTITION BY window_end, category_id ORDER BY cnt DESC, item_id) AS rank,
       item_id, cnt, cnt / sum(cnt) OVER (PARTITION BY window_end, category_id) AS share
FROM counts
QUALIFY rank <= 3
