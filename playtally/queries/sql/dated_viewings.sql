-- uses: clean_watch_logs
SELECT *, timestamp::DATE AS date, date_trunc('week', timestamp)::DATE AS week_start
FROM clean_watch_logs
WHERE timestamp IS NOT NULL
