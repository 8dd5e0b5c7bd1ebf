-- uses: genre_popularity
SELECT CASE WHEN rank <= 5 THEN genre ELSE 'Others' END AS genre, min(rank) AS position,
       sum(watch_count)::BIGINT AS watch_count,
       100 * sum(watch_count) / sum(sum(watch_count)) OVER () AS percent
FROM genre_popularity
GROUP BY 1
