-- Every distinct behavior event of the typed table and the raw lines.
SELECT *, epoch_ms(epoch_s * 1000)::DATE AS day
FROM (
    SELECT user_id, item_id, category_id, behavior, epoch_s FROM behavior_events WHERE epoch_s IS NOT NULL
    UNION
    SELECT user_id, item_id, category_id, behavior, epoch_s FROM {{ingest_behavior}} WHERE status = 'ok'
)
