-- uses: enriched_viewings
SELECT country, genre, count(*) AS watch_count,
       count(*) / sum(count(*)) OVER (PARTITION BY country) AS popularity_score
FROM enriched_viewings
WHERE country IS NOT NULL AND genre IS NOT NULL
GROUP BY country, genre
