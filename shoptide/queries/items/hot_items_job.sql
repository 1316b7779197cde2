-- The three most viewed items per sliding window, from the raw lines.
WITH counts AS (
    SELECT window_end, item_id, count(*) AS cnt
    FROM (SELECT item_id, (epoch_s // 300 + unnest(range(1, 13))) * 300 AS window_end FROM {{streamed_views}})
    GROUP BY ALL
)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rank, item_id, cnt
FROM counts
QUALIFY rank <= 3
