-- uses: csv_records
SELECT file_id, line_no, texts[1] AS user_id, texts[2] AS name,
       try_cast(texts[3] AS TIMESTAMP) AS signup_date, texts[4] AS country, texts[5] AS age_group
FROM csv_records
WHERE feed = 'users' AND is_record AND NOT malformed AND NOT bad_value
