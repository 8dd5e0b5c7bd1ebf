-- uses: mart_watch_summary, mart_user_engagement, mart_genre_trends
-- uses: mart_daily_active_users, mart_weekly_active_users
WITH filled AS (
    SELECT 'watch_summary' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM mart_watch_summary
    UNION ALL BY NAME
    SELECT 'user_engagement' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM mart_user_engagement
    UNION ALL BY NAME
    SELECT 'genre_trends' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM mart_genre_trends
    UNION ALL BY NAME
    SELECT 'daily_active_users' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM mart_daily_active_users
    UNION ALL BY NAME
    SELECT 'weekly_active_users' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM mart_weekly_active_users
)
SELECT table_name, column_name, row_count, row_count - non_null AS null_count
FROM filled UNPIVOT (non_null FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
