-- The complete stored clicks, numbered in arrival order per user, ad and day.
SELECT *, epoch_ms(epoch_s * 1000)::DATE AS day,
       row_number() OVER (PARTITION BY user_id, ad_id, day ORDER BY seq) AS click_number
FROM ad_clicks
WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND epoch_s IS NOT NULL
