-- uses: parsed_movies
WITH by_genre AS (
    SELECT *,
           coalesce(given, median(given) OVER (PARTITION BY coalesce(genre, 'Unknown'))) AS filled
    FROM parsed_movies
), overall AS (
    SELECT *, median(filled) OVER () AS fallback FROM by_genre
)
SELECT movie_id, title, coalesce(genre, 'Unknown') AS genre, coalesce(filled, fallback) AS duration,
       release_year,
       CASE WHEN given IS NOT NULL THEN 'given'
            WHEN filled IS NOT NULL THEN 'genre_median'
            WHEN fallback IS NOT NULL THEN 'overall_median'
            ELSE 'none' END AS duration_source
FROM overall
