-- uses: mart_daily_active_users, mart_weekly_active_users
SELECT year, week, printf('%d-W%02d', year, week) AS week_label,
       avg(daily_active_users) AS avg_dau, weekly_active_users,
       avg_dau / weekly_active_users AS stickiness
FROM mart_weekly_active_users
JOIN mart_daily_active_users ON isoyear(date) = year AND weekofyear(date) = week
GROUP BY year, week, weekly_active_users
