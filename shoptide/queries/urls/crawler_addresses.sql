-- Addresses with more than 60 requests in some 60 seconds.
WITH rated AS (
    SELECT *, count(*) OVER (PARTITION BY ip ORDER BY epoch_s RANGE 59 PRECEDING) AS rate
    FROM {{ingest_access_log}} WHERE ip <> ''
)
SELECT ip, max(rate) AS peak_requests, first(epoch_s ORDER BY rate DESC, epoch_s) AS peak_s,
       count(*) AS requests, count(DISTINCT url) AS urls
FROM rated
GROUP BY ip
HAVING peak_requests > 60
