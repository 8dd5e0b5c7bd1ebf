-- uses: dated_viewings
SELECT movie_id, next_id, count(*) AS transitions
FROM (
    SELECT movie_id,
           lead(movie_id) OVER (PARTITION BY user_id ORDER BY timestamp, movie_id) AS next_id
    FROM dated_viewings
)
WHERE next_id <> movie_id
GROUP BY movie_id, next_id
