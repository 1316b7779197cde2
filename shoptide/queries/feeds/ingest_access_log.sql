-- Each access log line with its status and typed fields. A time is well formed if it prints back as it was.
WITH split AS (
    SELECT seq, [regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR f IN string_split(line, ' ')] AS text
    FROM access_lines
), typed AS (
    SELECT *, try_strptime(text[4], '%d/%m/%Y:%H:%M:%S') AS moment,
           CASE WHEN coalesce(text[7], '') = '' THEN 'too_few_fields'
                WHEN strftime(moment, '%d/%m/%Y:%H:%M:%S') = text[4] AND year(moment) >= 1970 THEN 'ok'
                ELSE 'bad_time' END AS status
    FROM split
)
SELECT seq, status,
       if(status = 'ok', text[1], NULL) AS ip,
       if(status = 'ok', text[2], NULL) AS user_id,
       if(status = 'ok', epoch(moment), NULL)::BIGINT AS epoch_s,
       if(status = 'ok', text[6], NULL) AS method,
       if(status = 'ok', text[7], NULL) AS url
FROM typed
