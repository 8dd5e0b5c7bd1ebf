SELECT user_id, count(*) AS watch_count,
       coalesce(sum(watch_time) FILTER (NOT isnan(watch_time)), 0) AS watch_time,
       min(timestamp) AS first_viewing, max(timestamp) AS last_viewing,
       nullif(count(*) FILTER (received_at < '2025-03-12'), 0) AS count_before,
       CASE WHEN min(received_at) >= '2025-03-12' THEN 'inserted'
            WHEN max(received_at) >= '2025-03-12' THEN 'updated'
            ELSE 'unchanged' END AS change
FROM watch_logs
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
GROUP BY user_id
