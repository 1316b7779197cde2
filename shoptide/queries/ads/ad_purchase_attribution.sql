-- Each purchase with the buyer's last passed click of the day before it.
SELECT b.seq AS buy_seq, b.user_id, b.item_id, b.epoch_s AS buy_s,
       c.seq AS click_seq, c.ad_id, c.province, c.epoch_s AS click_s
FROM (FROM behavior_events WHERE behavior = 'buy' AND user_id IS NOT NULL AND epoch_s IS NOT NULL) b
LEFT JOIN (FROM {{numbered_clicks}} WHERE click_number <= 100) c
  ON c.user_id = b.user_id AND c.epoch_s BETWEEN b.epoch_s - 86400 AND b.epoch_s
QUALIFY row_number() OVER (PARTITION BY b.seq ORDER BY c.epoch_s DESC, c.seq DESC) = 1
