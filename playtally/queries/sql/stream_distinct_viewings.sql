-- uses: clean_watch_logs
SELECT DISTINCT * FROM clean_watch_logs
