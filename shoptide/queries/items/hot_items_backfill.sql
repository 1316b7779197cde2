-- The three most viewed items per sliding window, from the typed table.
WITH counts AS (
    SELECT window_end, item_id, count(*) AS cnt FROM {{views_in_sliding_hours}} WHERE item_id IS NOT NULL GROUP BY ALL
)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rank, item_id, cnt,
       epoch_ms(window_end * 1000)::DATE AS day
FROM counts
QUALIFY rank <= 3
