-- uses: audience_overlaps
WITH RECURSIVE links AS (
    SELECT movie_id, other_id FROM audience_overlaps WHERE 5 * shared >= either
), reachable AS (
    SELECT DISTINCT movie_id AS origin, movie_id FROM audiences
    UNION
    SELECT origin, other_id FROM reachable JOIN links USING (movie_id)
)
SELECT origin AS movie_id, min(r.movie_id) AS cluster_id, count(*) AS cluster_size,
       (SELECT count(*) FROM links WHERE links.movie_id = origin) AS links
FROM reachable r
GROUP BY origin
