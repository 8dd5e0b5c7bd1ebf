-- uses: mart_user_engagement
SELECT strftime(signup_date, '%Y-%m') AS signup_month, count(*) AS total_users,
       count(*) FILTER (watch_count > 0) AS active_users,
       active_users / total_users AS retention_rate
FROM mart_user_engagement
WHERE signup_date IS NOT NULL
GROUP BY signup_month
