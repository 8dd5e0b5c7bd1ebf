-- uses: clean_movies, corrected_entries, corrected_watch_summary
WITH entries AS (
    SELECT movie_id, title, genre, duration FROM clean_movies
), changed AS (
    (FROM entries EXCEPT ALL FROM corrected_entries)
    UNION ALL
    (FROM corrected_entries EXCEPT ALL FROM entries)
)
SELECT *, movie_id IN (SELECT movie_id FROM changed WHERE movie_id IS NOT NULL) AS rewritten
FROM corrected_watch_summary
