-- The page views among the raw lines, with the end of their hour and their user's hash.
SELECT *, (epoch_s // 3600 + 1) * 3600 AS hour_end,
       list_reduce([ascii(c)::HUGEINT FOR c IN string_split(user_id::VARCHAR, '')], lambda h, c: h * 61 + c) AS user_hash
FROM {{ingest_behavior}}
WHERE behavior = 'pv'
