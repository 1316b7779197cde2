-- Every stored click with its number and what the cap does with it.
SELECT c.*, click_number,
       CASE WHEN click_number IS NULL THEN 'invalid' WHEN click_number <= 100 THEN 'passed' ELSE 'dropped' END AS status
FROM ad_clicks c LEFT JOIN {{numbered_clicks}} USING (seq)
