-- uses: dated_viewings, clean_movies, country_states
WITH located AS MATERIALIZED (
    SELECT v.movie_id, s.country
    FROM dated_viewings v
    ASOF JOIN country_states s ON s.user_id = v.user_id AND v.timestamp >= s.since
)
SELECT country, genre, count(*) AS watch_count,
       count(*) / sum(count(*)) OVER (PARTITION BY country) AS popularity_score
FROM located
JOIN clean_movies USING (movie_id)
WHERE country IS NOT NULL
GROUP BY country, genre
