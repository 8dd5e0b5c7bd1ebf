SELECT * FROM movies ANTI JOIN movie_updates USING (movie_id)
UNION ALL
SELECT movie_id, title, genre, duration, release_year FROM movie_updates
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY changed_at DESC, update_id DESC) = 1
