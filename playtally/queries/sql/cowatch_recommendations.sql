-- uses: similar_titles
WITH scores AS (
    SELECT user_id, similar_id AS movie_id, sum(11 - rank)::BIGINT AS score
    FROM audiences
    JOIN similar_titles USING (movie_id)
    GROUP BY user_id, similar_id
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS rank,
       movie_id, score
FROM scores
ANTI JOIN audiences USING (user_id, movie_id)
QUALIFY rank <= 10
