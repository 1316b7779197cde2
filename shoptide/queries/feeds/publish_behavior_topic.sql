-- Each behavior event that fits on one comma-separated line, as that line.
SELECT concat(user_id, ',', item_id, ',', category_id, ',', behavior, ',', epoch_s) AS value
FROM behavior_events
WHERE NOT regexp_matches(coalesce(behavior, ''), '[,\r\n]')
