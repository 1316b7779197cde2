-- Each receipt line with its status and typed fields.
WITH split AS (
    SELECT seq, [regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR f IN string_split(line, ',')] AS text
    FROM receipt_lines
), typed AS (
    SELECT *, TRY_CAST(regexp_extract(text[3], '^[+-]?[0-9]+$') AS BIGINT) AS seconds,
           CASE WHEN coalesce(len(text), 0) < 3 THEN 'too_few_fields'
                WHEN seconds BETWEEN 0 AND 9999999999 THEN 'ok'
                ELSE 'bad_time' END AS status
    FROM split
)
SELECT seq, status,
       if(status = 'ok', nullif(text[1], ''), NULL) AS tx_id,
       if(status = 'ok', text[2], NULL) AS pay_channel,
       if(status = 'ok', seconds, NULL) AS epoch_s
FROM typed
