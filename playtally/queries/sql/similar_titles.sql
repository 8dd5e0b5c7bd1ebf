-- uses: audience_overlaps
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY shared / either DESC, other_id)::INT
           AS rank,
       other_id AS similar_id, shared AS shared_viewers, shared / either AS similarity
FROM audience_overlaps
QUALIFY rank <= 10
