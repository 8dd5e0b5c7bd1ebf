-- uses: mart_genre_trends
SELECT country,
       sum(if(genre = 'Action', popularity_score, 0)) AS action,
       sum(if(genre = 'Animation', popularity_score, 0)) AS animation,
       sum(if(genre = 'Comedy', popularity_score, 0)) AS comedy,
       sum(if(genre = 'Documentary', popularity_score, 0)) AS documentary,
       sum(if(genre = 'Drama', popularity_score, 0)) AS drama,
       sum(if(genre = 'Horror', popularity_score, 0)) AS horror,
       sum(if(genre = 'Sci-Fi', popularity_score, 0)) AS sci_fi,
       sum(if(genre = 'Unknown', popularity_score, 0)) AS unknown_genre,
       sum(if(genre IN ('Action', 'Animation', 'Comedy', 'Documentary', 'Drama', 'Horror',
                        'Sci-Fi', 'Unknown'), 0, popularity_score)) AS other_genres
FROM mart_genre_trends
GROUP BY country
