-- with: watch_logs = enlarged_watch_logs
-- with: movies = enlarged_movies
-- with: users = enlarged_users
-- uses: table_totals
SELECT * FROM table_totals
