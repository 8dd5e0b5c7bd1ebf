-- with: movies = corrected_movies
-- uses: clean_movies
SELECT movie_id, title, genre, duration FROM clean_movies
