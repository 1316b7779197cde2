-- Each login line with its status and typed fields.
WITH split AS (
    SELECT seq, [regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR f IN string_split(line, ',')] AS text
    FROM login_lines
), typed AS (
    SELECT *, [TRY_CAST(regexp_extract(f, '^[+-]?[0-9]+$') AS BIGINT) FOR f IN text] AS number,
           CASE WHEN coalesce(len(text), 0) < 4 THEN 'too_few_fields'
                WHEN number[1] IS NULL THEN 'bad_id'
                WHEN number[4] BETWEEN 0 AND 9999999999 THEN 'ok'
                ELSE 'bad_time' END AS status
    FROM split
)
SELECT seq, status,
       if(status = 'ok', number[1], NULL) AS user_id,
       if(status = 'ok', text[2], NULL) AS ip,
       if(status = 'ok', text[3], NULL) AS event_type,
       if(status = 'ok', number[4], NULL) AS epoch_s
FROM typed
