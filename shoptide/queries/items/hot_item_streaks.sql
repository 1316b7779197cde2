-- Unbroken series of windows in which an item is ranked.
WITH marked AS (
    SELECT *, lag(window_end) OVER (PARTITION BY item_id ORDER BY window_end) IS DISTINCT FROM window_end - 300 AS starts
    FROM {{hot_items_backfill}}
), labelled AS (
    SELECT *, max(if(starts, window_end, NULL)) OVER (PARTITION BY item_id ORDER BY window_end) AS first_window_end
    FROM marked
)
SELECT item_id, first_window_end, max(window_end) AS last_window_end, count(*) AS window_count,
       min(rank) AS best_rank, max(cnt) AS peak_cnt
FROM labelled
GROUP BY ALL
