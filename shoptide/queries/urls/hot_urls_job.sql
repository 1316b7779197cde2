-- The five most requested URLs per sliding window.
WITH counts AS (
    SELECT window_end, url, count(*) AS cnt
    FROM (
        SELECT url, (epoch_s // 5 + unnest(range(1, 121))) * 5 AS window_end
        FROM {{ingest_access_log}} WHERE status = 'ok'
    )
    GROUP BY ALL
)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS rank, url, cnt
FROM counts
QUALIFY rank <= 5
