-- Each window's ranking as text.
SELECT window_end,
       strftime(epoch_ms(window_end * 1000), '%Y-%m-%d %H:%M:%S.0')
       || string_agg(chr(10) || rank || '. item=' || item_id || ' views=' || cnt, '' ORDER BY rank) AS report
FROM {{hot_items_backfill}}
GROUP BY window_end
