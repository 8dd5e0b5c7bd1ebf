-- uses: clean_watch_logs
SELECT user_id, movie_id, count(*) OVER (PARTITION BY movie_id) AS size
FROM clean_watch_logs
GROUP BY user_id, movie_id
