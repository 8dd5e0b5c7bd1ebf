SELECT user_id, movie_id,
       CASE WHEN watch_time IS NULL OR isnan(watch_time) THEN 0 ELSE watch_time END AS watch_time,
       device, timestamp
FROM watch_logs
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
