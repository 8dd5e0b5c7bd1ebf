-- uses: content_watch_time
SELECT row_number() OVER (ORDER BY watch_time DESC, movie_id, title)::INT AS rank, movie_id, title,
       CASE WHEN length(title) < 15 THEN title ELSE left(title, 12) || '...' END AS short_title,
       watch_time
FROM content_watch_time
QUALIFY rank <= 10
