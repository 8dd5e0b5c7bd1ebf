-- uses: validate_csv_files, ingest_user_csv
SELECT * FROM users
UNION ALL BY NAME
SELECT * EXCLUDE (file_id, line_no) FROM ingest_user_csv
WHERE file_id IN (SELECT file_id FROM validate_csv_files WHERE accepted AND feed = 'users')
