-- Requests, addresses and paths per hour and site section.
SELECT (epoch_s // 3600 + 1) * 3600 AS window_end, regexp_extract(path, '^[^/]*(/[^/]*)?') AS section,
       count(*) AS requests, count(DISTINCT ip) AS addresses, count(DISTINCT path) AS paths
FROM (SELECT *, regexp_extract(url, '^[^?#]*') AS path FROM {{ingest_access_log}} WHERE status = 'ok')
GROUP BY ALL
