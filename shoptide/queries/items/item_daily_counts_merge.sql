-- The four behaviors counted per day and item.
SELECT epoch_ms(epoch_s * 1000)::DATE AS day, item_id,
       count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'cart') AS carts,
       count(*) FILTER (behavior = 'fav') AS favs, count(*) FILTER (behavior = 'buy') AS buys
FROM behavior_events
WHERE item_id IS NOT NULL AND epoch_s IS NOT NULL AND behavior IN ('pv', 'cart', 'fav', 'buy')
GROUP BY ALL
