-- uses: dated_viewings
SELECT date, count(DISTINCT user_id) AS daily_active_users
FROM dated_viewings
GROUP BY date
