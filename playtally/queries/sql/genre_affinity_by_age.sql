-- uses: enriched_viewings
WITH counts AS (
    SELECT age_group, genre, count(*) AS watch_count
    FROM enriched_viewings
    WHERE age_group IS NOT NULL AND genre IS NOT NULL
    GROUP BY age_group, genre
)
SELECT *, watch_count / sum(watch_count) OVER (PARTITION BY age_group) AS share,
       share / (sum(watch_count) OVER (PARTITION BY genre) / sum(watch_count) OVER ()) AS lift,
       row_number() OVER (PARTITION BY age_group ORDER BY watch_count DESC, genre)::INT AS rank
FROM counts
