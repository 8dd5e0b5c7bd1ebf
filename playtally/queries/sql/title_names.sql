SELECT movie_id, min(title) AS title FROM movies GROUP BY movie_id
