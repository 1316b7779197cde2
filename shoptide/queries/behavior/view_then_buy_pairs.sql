-- Views whose user's next event is a purchase less than a minute later.
SELECT seq AS view_seq, lead(seq) OVER own AS buy_seq, user_id, item_id AS viewed_item_id,
       lead(item_id) OVER own AS bought_item_id, epoch_s AS view_s, lead(epoch_s) OVER own AS buy_s
FROM behavior_events
WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
WINDOW own AS (PARTITION BY user_id ORDER BY epoch_s, seq)
QUALIFY behavior = 'pv' AND lead(behavior) OVER own = 'buy' AND buy_s - view_s < 60
