-- uses: audience_overlaps
WITH baskets AS (
    SELECT count(DISTINCT user_id) AS n FROM audiences
), antecedents AS (
    SELECT user_id, movie_id AS antecedent_1, NULL AS antecedent_2, size AS holders FROM audiences
    UNION ALL
    SELECT a.user_id, o.movie_id, o.other_id, o.shared
    FROM audience_overlaps o
    JOIN audiences a ON a.movie_id = o.movie_id
    JOIN audiences b ON b.movie_id = o.other_id AND b.user_id = a.user_id
    WHERE o.movie_id < o.other_id AND o.shared >= 5 AND 100 * o.shared >= (FROM baskets)
)
SELECT antecedent_1, antecedent_2, movie_id AS consequent, count(*) AS viewers,
       count(*) / (FROM baskets) AS support, count(*) / holders AS confidence,
       confidence / (size / (FROM baskets)) AS lift
FROM antecedents
JOIN audiences USING (user_id)
WHERE movie_id <> antecedent_1 AND movie_id IS DISTINCT FROM antecedent_2
GROUP BY antecedent_1, antecedent_2, movie_id, holders, size
HAVING viewers >= 5 AND 100 * viewers >= (FROM baskets) AND 2 * viewers >= holders
