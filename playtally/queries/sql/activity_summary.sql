-- uses: weekly_stickiness, hourly_views, weekday_views
SELECT (SELECT avg(daily_active_users) FROM mart_daily_active_users) AS avg_dau,
       (SELECT avg(weekly_active_users) FROM mart_weekly_active_users) AS avg_wau,
       (SELECT avg(stickiness) FROM weekly_stickiness) AS stickiness,
       (SELECT hour FROM hourly_views WHERE is_peak) AS peak_hour,
       (SELECT views FROM hourly_views WHERE is_peak) AS peak_hour_views,
       (SELECT day_of_week FROM weekday_views WHERE is_peak) AS peak_day,
       (SELECT views FROM weekday_views WHERE is_peak) AS peak_day_views
