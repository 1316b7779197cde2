-- Each cart addition with the first purchase of the item that follows within the hour.
WITH actions AS (
    SELECT * FROM behavior_events WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND epoch_s IS NOT NULL
)
SELECT c.seq AS cart_seq, c.user_id, c.item_id, c.epoch_s AS cart_s,
       if(b.seq IS NULL, 'abandoned', 'bought') AS status, b.seq AS buy_seq, b.epoch_s AS buy_s
FROM (FROM actions WHERE behavior = 'cart') c
LEFT JOIN (FROM actions WHERE behavior = 'buy') b
  ON b.user_id = c.user_id AND b.item_id = c.item_id
 AND (b.epoch_s, b.seq) > (c.epoch_s, c.seq) AND b.epoch_s < c.epoch_s + 3600
QUALIFY row_number() OVER (PARTITION BY c.seq ORDER BY b.epoch_s, b.seq) = 1
