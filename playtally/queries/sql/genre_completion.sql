-- uses: mart_watch_summary
SELECT genre, avg(watch_completion) AS watch_completion,
       row_number() OVER (ORDER BY avg(watch_completion) DESC NULLS LAST, genre)::INT AS rank
FROM mart_watch_summary
WHERE genre IS NOT NULL
GROUP BY genre
