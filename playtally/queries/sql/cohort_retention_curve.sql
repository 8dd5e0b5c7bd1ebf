-- uses: dated_viewings
WITH members AS (
    SELECT user_id, date_trunc('month', min(signup_date)) AS cohort
    FROM users
    WHERE user_id IS NOT NULL AND signup_date IS NOT NULL
    GROUP BY user_id
), monthly AS (
    SELECT user_id, date_trunc('month', timestamp) AS month, sum(watch_time) AS minutes
    FROM dated_viewings
    GROUP BY ALL
)
SELECT strftime(cohort, '%Y-%m') AS signup_month,
       date_diff('month', cohort, month)::INT AS months_since,
       count(*) AS cohort_users, count(minutes) AS active_users,
       coalesce(sum(minutes), 0) AS watch_time, active_users / cohort_users AS retention_rate
FROM members
JOIN (SELECT DISTINCT month FROM monthly) ON month >= cohort
LEFT JOIN monthly USING (user_id, month)
GROUP BY cohort, month
