-- uses: clean_watch_logs, clean_movies, clean_users
SELECT v.*, m.title, m.genre, m.duration, m.release_year,
       u.name, u.signup_date, u.country, u.age_group
FROM clean_watch_logs v
LEFT JOIN clean_movies m ON m.movie_id = v.movie_id
LEFT JOIN clean_users u ON u.user_id = v.user_id
