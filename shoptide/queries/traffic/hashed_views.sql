-- The stored page views that have a user, with that user's hash.
SELECT *,
       list_reduce([ascii(c)::HUGEINT FOR c IN string_split(user_id::VARCHAR, '')], lambda h, c: h * 61 + c) AS user_hash
FROM {{stored_views}}
WHERE user_id IS NOT NULL
