-- uses: parsed_movies
WITH counts AS (
    SELECT 'watch_logs' AS table_name, count(*) AS total_rows,
           count(*) - count(user_id) AS null_user_id,
           count(*) - count(movie_id) AS null_movie_id,
           count(*) - count(timestamp) AS null_timestamp,
           count(*) FILTER (watch_time IS NULL OR isnan(watch_time)) AS missing_watch_time,
           count(*) FILTER (watch_time < 0) AS negative_watch_time,
           (SELECT count(user_id) FROM watch_logs ANTI JOIN users USING (user_id)) AS unknown_user,
           (SELECT count(movie_id) FROM watch_logs ANTI JOIN movies USING (movie_id))
               AS unknown_movie,
           count(*) FILTER (timestamp > received_at) AS future_timestamp,
           count(*) FILTER (received_at > timestamp + INTERVAL 24 HOUR) AS late,
           count(*) - count(DISTINCT (user_id, movie_id, watch_time, device, timestamp)) AS repeated
    FROM watch_logs
    UNION ALL BY NAME
    SELECT 'movies' AS table_name, count(*) AS total_rows,
           count(*) - count(movie_id) AS null_movie_id,
           count(movie_id) - count(DISTINCT movie_id) AS repeated_id,
           count(*) - count(genre) AS null_genre,
           count(*) - count(given) AS missing_duration
    FROM parsed_movies
    UNION ALL BY NAME
    SELECT 'users' AS table_name, count(*) AS total_rows,
           count(*) - count(user_id) AS null_user_id,
           count(user_id) - count(DISTINCT user_id) AS repeated_id,
           count(*) - count(signup_date) AS null_signup_date,
           count(*) - count(country) AS null_country,
           count(*) - count(age_group) AS null_age_group
    FROM users
)
SELECT table_name, check_name, failing_rows, total_rows
FROM counts UNPIVOT (failing_rows FOR check_name IN (COLUMNS(* EXCLUDE (table_name, total_rows))))
