-- The URL ranking if a window takes no request once a time 70 seconds past its end has been seen.
WITH clocked AS (
    SELECT url, epoch_s, max(epoch_s) OVER (ORDER BY seq) AS clock FROM {{ingest_access_log}} WHERE status = 'ok'
), counts AS (
    SELECT window_end, url, count(*) AS cnt, count(*) FILTER (clock >= window_end + 10) AS late_cnt
    FROM (SELECT *, (epoch_s // 5 + unnest(range(1, 121))) * 5 AS window_end FROM clocked)
    WHERE clock < window_end + 70
    GROUP BY window_end, url
)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS rank, url, cnt, late_cnt
FROM counts
QUALIFY rank <= 5
