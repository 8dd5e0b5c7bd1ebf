-- uses: mart_genre_trends
SELECT *
FROM mart_genre_trends
QUALIFY row_number() OVER (PARTITION BY country ORDER BY watch_count DESC, genre) = 1
