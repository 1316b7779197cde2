-- Of each day's new users, how many view again so many days later.
WITH views AS (
    SELECT user_id, day, min(day) OVER (PARTITION BY user_id) AS cohort_day
    FROM {{stored_views}} WHERE user_id IS NOT NULL
), cohorts AS (
    SELECT cohort_day, count(DISTINCT user_id) AS cohort_size FROM views GROUP BY ALL
)
SELECT cohort_day, day - cohort_day AS days_later, count(DISTINCT user_id) AS visitors, cohort_size,
       visitors / cohort_size AS retention
FROM views JOIN cohorts USING (cohort_day)
GROUP BY cohort_day, day, cohort_size
