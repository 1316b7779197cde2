-- Passed and dropped clicks per day at three levels of place.
SELECT day, ['city', 'province', 'day'][1 + grouping(city) + grouping(province)] AS level, province, city,
       count(*) FILTER (click_number <= 100) AS passed, count(*) FILTER (click_number > 100) AS dropped,
       count(DISTINCT user_id) FILTER (click_number <= 100) AS users
FROM {{numbered_clicks}}
GROUP BY day, ROLLUP (province, city)
