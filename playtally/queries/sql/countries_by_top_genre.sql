-- uses: top_genre_by_country
SELECT genre, list(country ORDER BY country) AS countries,
       string_agg(country, ', ' ORDER BY country) AS country_list, count(*) AS country_count,
       row_number() OVER (ORDER BY count(*) DESC, genre)::INT AS rank
FROM top_genre_by_country
GROUP BY genre
