SELECT 'watch_logs' AS table_name, nullif(user_id, '') AS user_id, nullif(movie_id, '') AS movie_id,
       if(isnan(watch_time), NULL, watch_time) AS watch_time, nullif(device, '') AS device,
       timestamp
FROM watch_logs
UNION ALL BY NAME
SELECT 'movies' AS table_name, nullif(movie_id, '') AS movie_id, nullif(title, '') AS title,
       nullif(genre, '') AS genre, nullif(duration, '') AS duration, release_year
FROM movies
UNION ALL BY NAME
SELECT 'users' AS table_name, nullif(user_id, '') AS user_id, nullif(name, '') AS name, signup_date,
       nullif(country, '') AS country, nullif(age_group, '') AS age_group
FROM users
