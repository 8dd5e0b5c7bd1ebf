-- uses: dated_viewings, title_names
WITH ranked AS (
    SELECT week_start,
           row_number() OVER (PARTITION BY week_start ORDER BY sum(watch_time) DESC, movie_id)::INT
               AS rank,
           movie_id, title, sum(watch_time) AS watch_time
    FROM dated_viewings
    JOIN title_names USING (movie_id)
    GROUP BY week_start, movie_id, title
)
SELECT *,
       (SELECT rank FROM ranked WHERE movie_id = r.movie_id AND week_start = r.week_start - 7)
           AS previous_rank,
       (SELECT count(*) FROM ranked
        WHERE movie_id = r.movie_id AND week_start <= r.week_start AND rank <= 10) AS weeks_on_chart
FROM ranked r
WHERE rank <= 10
