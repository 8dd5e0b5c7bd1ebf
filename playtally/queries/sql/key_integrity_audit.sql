-- uses: clean_watch_logs
WITH viewed AS (
    SELECT 'movies' AS dimension, movie_id AS id, count(*) AS viewings
    FROM clean_watch_logs GROUP BY movie_id
    UNION ALL
    SELECT 'users', user_id, count(*) FROM clean_watch_logs GROUP BY user_id
), listed AS (
    SELECT 'movies' AS dimension, movie_id AS id, count(*) AS n, count(DISTINCT movies) AS variants
    FROM movies GROUP BY movie_id
    UNION ALL
    SELECT 'users', user_id, count(*), count(DISTINCT users) FROM users GROUP BY user_id
)
SELECT dimension, id,
       CASE WHEN n IS NULL THEN 'orphan' WHEN variants = 1 THEN 'copied' ELSE 'conflicting' END
           AS problem,
       coalesce(n, 0) AS dimension_rows, viewings, coalesce(viewings * (n - 1), 0) AS surplus_rows
FROM viewed
LEFT JOIN listed USING (dimension, id)
WHERE n IS DISTINCT FROM 1
