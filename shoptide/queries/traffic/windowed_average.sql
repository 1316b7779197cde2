-- The mean view time per sliding window and category.
SELECT window_end, category_id, count(*) AS cnt, avg(epoch_s) AS mean_epoch_s
FROM {{views_in_sliding_hours}}
GROUP BY ALL
