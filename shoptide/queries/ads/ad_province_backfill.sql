-- The first 100 stored clicks per user, ad and day, counted per sliding window and province.
SELECT window_end, province, count(*) AS cnt
FROM (
    SELECT province, (floor(epoch_s / 5)::BIGINT + unnest(range(1, 721))) * 5 AS window_end
    FROM {{numbered_clicks}} WHERE click_number <= 100
)
GROUP BY ALL
