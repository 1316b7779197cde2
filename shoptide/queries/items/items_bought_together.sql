-- Pairs of items that share at least two baskets, a basket being one user's purchases of one day.
WITH contents AS (
    SELECT DISTINCT user_id, floor(epoch_s / 86400) AS day, item_id
    FROM behavior_events
    WHERE behavior = 'buy' AND user_id IS NOT NULL AND item_id IS NOT NULL AND epoch_s IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS baskets FROM contents
)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS together, a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT (user_id, day)) FROM contents) / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b ON a.user_id = b.user_id AND a.day = b.day AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.baskets, b.baskets
HAVING count(*) >= 2
