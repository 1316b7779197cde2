-- Journeys of one user, item and category that reach a view, then the cart, then a purchase.
WITH viewed AS (
    SELECT *, min(epoch_s) FILTER (behavior = 'pv') OVER (PARTITION BY user_id, item_id, category_id) AS view_s
    FROM behavior_events WHERE user_id IS NOT NULL AND item_id IS NOT NULL
), carted AS (
    SELECT *, min(epoch_s) FILTER (behavior = 'cart' AND epoch_s >= view_s)
              OVER (PARTITION BY user_id, item_id, category_id) AS cart_s
    FROM viewed WHERE view_s IS NOT NULL
)
SELECT category_id, count(DISTINCT (user_id, item_id)) AS viewed,
       count(DISTINCT (user_id, item_id)) FILTER (cart_s IS NOT NULL) AS carted,
       count(DISTINCT (user_id, item_id)) FILTER (behavior = 'buy' AND epoch_s >= cart_s) AS bought
FROM carted
GROUP BY ALL
