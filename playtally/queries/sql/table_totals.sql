-- uses: mart_watch_summary, mart_user_engagement, mart_genre_trends
-- uses: mart_daily_active_users, mart_weekly_active_users
SELECT 'watch_logs' AS table_name, count(*) AS row_count, NULL::DOUBLE AS total FROM watch_logs
UNION ALL SELECT 'movies', count(*), NULL FROM movies
UNION ALL SELECT 'users', count(*), NULL FROM users
UNION ALL
SELECT 'watch_summary', count(*), coalesce(sum(watch_completion), 0) FROM mart_watch_summary
UNION ALL SELECT 'user_engagement', count(*), coalesce(sum(watch_time), 0) FROM mart_user_engagement
UNION ALL SELECT 'genre_trends', count(*), coalesce(sum(watch_count), 0) FROM mart_genre_trends
UNION ALL
SELECT 'daily_active_users', count(*), coalesce(sum(daily_active_users), 0)
FROM mart_daily_active_users
UNION ALL
SELECT 'weekly_active_users', count(*), coalesce(sum(weekly_active_users), 0)
FROM mart_weekly_active_users
