-- uses: validate_csv_files, ingest_watch_log_csv
SELECT * FROM watch_logs
UNION ALL BY NAME
SELECT * EXCLUDE (file_id, line_no) FROM ingest_watch_log_csv
WHERE file_id IN (SELECT file_id FROM validate_csv_files WHERE accepted AND feed = 'watch_logs')
