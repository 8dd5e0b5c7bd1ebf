SELECT timestamp::DATE AS date, count(*) FILTER (received_at < '2025-03-12') AS rows_before,
       count(*) AS rows_after,
       coalesce(sum(watch_time) FILTER (NOT isnan(watch_time)), 0) AS watch_time,
       bool_or(received_at >= '2025-03-12') AS touched
FROM watch_logs
LEFT JOIN movies USING (movie_id)
LEFT JOIN users USING (user_id)
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
GROUP BY date
