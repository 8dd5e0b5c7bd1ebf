-- uses: title_transitions
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY transitions DESC, next_id)::INT AS rank,
       next_id, transitions, transitions / sum(transitions) OVER (PARTITION BY movie_id) AS share
FROM title_transitions
QUALIFY rank <= 5
