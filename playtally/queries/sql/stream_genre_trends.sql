-- uses: mart_genre_trends
SELECT *, row_number() OVER (PARTITION BY country ORDER BY watch_count DESC, genre) = 1 AS is_top
FROM mart_genre_trends
