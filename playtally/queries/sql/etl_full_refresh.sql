-- uses: missing_markers
WITH profiles AS (
    SELECT user_id, if(country NOT IN (FROM missing_markers), country, 'Unknown') AS country
    FROM users
), catalogue AS (
    SELECT movie_id, if(genre NOT IN (FROM missing_markers), genre, 'Unknown') AS genre FROM movies
), joined AS (
    SELECT user_id, timestamp, genre, country
    FROM watch_logs
    LEFT JOIN catalogue USING (movie_id)
    LEFT JOIN profiles USING (user_id)
    WHERE user_id NOT IN (FROM missing_markers) AND movie_id NOT IN (FROM missing_markers)
)
SELECT 'input' AS stage, 'watch_logs' AS table_name, count(*) AS row_count FROM watch_logs
UNION ALL
SELECT 'input', 'movies', count(*) FROM movies
UNION ALL
SELECT 'input', 'users', count(*) FROM users
UNION ALL
SELECT 'mart', 'watch_summary', count(*) FROM joined
UNION ALL
SELECT 'mart', 'user_engagement', count(*)
FROM (SELECT DISTINCT user_id FROM joined) LEFT JOIN profiles USING (user_id)
UNION ALL
SELECT 'mart', 'genre_trends', count(DISTINCT (country, genre))
FROM joined WHERE country IS NOT NULL AND genre IS NOT NULL
UNION ALL
SELECT 'mart', 'daily_active_users', count(DISTINCT timestamp::DATE) FROM joined
UNION ALL
SELECT 'mart', 'weekly_active_users', count(DISTINCT date_trunc('week', timestamp)) FROM joined
