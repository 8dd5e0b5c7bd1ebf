-- uses: dated_viewings
SELECT experiment, arm, user_id, assigned_at, movie_id, timestamp, watch_time
FROM (SELECT DISTINCT * FROM experiment_assignments WHERE arm IS NOT NULL)
JOIN dated_viewings USING (user_id)
WHERE timestamp >= assigned_at AND timestamp < assigned_at + INTERVAL 7 DAY
