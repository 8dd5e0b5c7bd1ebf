-- uses: mart_watch_summary
SELECT genre, count(*) AS watch_count,
       100 * count(*) / (SELECT count(*) FROM mart_watch_summary) AS percent,
       row_number() OVER (ORDER BY count(*) DESC, genre)::INT AS rank
FROM mart_watch_summary
WHERE genre IS NOT NULL
GROUP BY genre
