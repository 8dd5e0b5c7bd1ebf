-- uses: csv_records
SELECT file_id, line_no, texts[1] AS user_id, texts[2] AS movie_id,
       try_cast(texts[3] AS DOUBLE) AS watch_time, texts[4] AS device,
       try_cast(texts[5] AS TIMESTAMP) AS timestamp
FROM csv_records
WHERE feed = 'watch_logs' AND is_record AND NOT malformed AND NOT bad_value
