-- uses: dated_viewings
SELECT isoyear(date)::INT AS year, weekofyear(date)::INT AS week,
       count(DISTINCT user_id) AS weekly_active_users
FROM dated_viewings
GROUP BY ALL
