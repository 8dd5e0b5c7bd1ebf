WITH counts AS (
    SELECT grain, date_trunc(grain, timestamp)::DATE AS period_start,
           nullif(count(DISTINCT user_id) FILTER (received_at < '2025-03-12'), 0) AS active_before,
           count(DISTINCT user_id) AS active_users
    FROM (SELECT *, unnest(['day', 'week']) AS grain FROM watch_logs)
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY grain, period_start
)
SELECT *,
       CASE WHEN active_before IS NULL THEN 'inserted'
            WHEN active_before <> active_users THEN 'updated'
            ELSE 'unchanged' END AS change
FROM counts
