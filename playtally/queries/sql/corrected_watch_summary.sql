-- with: movies = corrected_movies
-- uses: mart_watch_summary
SELECT * FROM mart_watch_summary
