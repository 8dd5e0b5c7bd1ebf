-- uses: mart_watch_summary
SELECT movie_id, title, sum(watch_time) AS watch_time
FROM mart_watch_summary
WHERE title IS NOT NULL
GROUP BY movie_id, title
