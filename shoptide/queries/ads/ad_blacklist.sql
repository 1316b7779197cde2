-- The 101st click of each user, ad and day that has one.
SELECT user_id, ad_id, day, seq AS warning_seq, epoch_s AS warning_s,
       count(*) OVER (PARTITION BY user_id, ad_id, day) AS click_count,
       'More than 100 clicks on one ad in one day' AS message
FROM {{numbered_clicks}}
QUALIFY click_number = 101
