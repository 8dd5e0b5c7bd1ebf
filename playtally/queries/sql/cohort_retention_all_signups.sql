-- uses: clean_watch_logs
SELECT strftime(signup_date, '%Y-%m') AS signup_month, count(*) AS total_users,
       count(*) FILTER (user_id IN (SELECT user_id FROM clean_watch_logs)) AS active_users,
       active_users / total_users AS retention_rate
FROM users
WHERE user_id IS NOT NULL AND signup_date IS NOT NULL
GROUP BY signup_month
