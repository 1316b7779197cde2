-- Views, visitors and top items per sliding hour, counting a view only in windows still open.
WITH lines AS (
    SELECT *, max(epoch_s) OVER (ORDER BY seq) AS clock FROM {{ingest_behavior}} WHERE status = 'ok'
), counted AS (
    SELECT * FROM (
        SELECT *, (epoch_s // 300 + unnest(range(1, 13))) * 300 AS window_end
        FROM lines WHERE behavior = 'pv'
    ) WHERE window_end > clock
), ranked AS (
    SELECT window_end, item_id, count(*) AS cnt,
           row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, item_id) AS rank
    FROM counted GROUP BY window_end, item_id
), traffic AS (
    SELECT window_end, count(*) AS pv, count(DISTINCT user_id) AS uv FROM counted GROUP BY ALL
), ticks AS (
    SELECT clock, min(seq) AS closed_seq FROM lines GROUP BY ALL
)
SELECT window_end, rank, item_id, cnt, pv, uv, closed_seq
FROM ranked JOIN traffic USING (window_end) ASOF LEFT JOIN ticks ON window_end <= clock
WHERE rank <= 3
