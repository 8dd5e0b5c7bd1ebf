-- uses: clean_watch_logs, clean_movies
WITH genres AS (
    SELECT genre, count(DISTINCT movie_id) AS titles, count(*) - count(user_id) AS unwatched_titles,
           coalesce(sum(watch_time), 0) AS watch_time
    FROM (SELECT DISTINCT movie_id, genre FROM clean_movies WHERE movie_id IS NOT NULL)
    LEFT JOIN clean_watch_logs USING (movie_id)
    GROUP BY genre
)
SELECT *, titles / sum(titles) OVER () AS title_share,
       watch_time / nullif(sum(watch_time) OVER (), 0) AS time_share,
       time_share / title_share AS demand_index
FROM genres
