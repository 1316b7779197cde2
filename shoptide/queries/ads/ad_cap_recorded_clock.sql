-- Complete clicks, numbered per user, ad and the UTC day on which they were processed.
SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, day ORDER BY seq) AS click_number,
       if(click_number <= 100, 'passed', 'dropped') AS status
FROM (SELECT *, epoch_ms(processed_ms)::DATE AS day FROM ad_click_arrivals)
WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND epoch_s IS NOT NULL
