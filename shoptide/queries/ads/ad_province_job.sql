-- The first 100 streamed clicks per user, ad and day, counted per sliding window and province.
WITH passed AS (
    SELECT * FROM {{ingest_ad_clicks}} WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY user_id, ad_id, epoch_s // 86400 ORDER BY seq) <= 100
)
SELECT window_end, province, count(*) AS cnt
FROM (SELECT province, (epoch_s // 5 + unnest(range(1, 721))) * 5 AS window_end FROM passed)
GROUP BY ALL
