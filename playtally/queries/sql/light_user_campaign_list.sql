-- uses: mart_user_engagement
WITH quiet AS (
    SELECT user_id, max(timestamp) AS last_viewing
    FROM clean_watch_logs
    WHERE user_id IN (SELECT user_id FROM mart_user_engagement WHERE engagement_level = 'Light')
    GROUP BY user_id
    HAVING last_viewing < '2025-03-18'
), favourites AS (
    SELECT user_id, genre, count(*) AS n
    FROM clean_watch_logs
    JOIN clean_movies USING (movie_id)
    GROUP BY user_id, genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, genre) = 1
)
SELECT user_id, last_viewing, genre AS favourite_genre, coalesce(n, 0) AS genre_viewings
FROM quiet
LEFT JOIN favourites USING (user_id)
