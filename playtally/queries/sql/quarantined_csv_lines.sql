-- uses: csv_records
SELECT file_id, feed, line_no,
       CASE WHEN malformed THEN malformation
            WHEN feed = 'movies' THEN 'unreadable release_year'
            WHEN feed = 'users' THEN 'unreadable signup_date'
            WHEN NOT number_fits THEN 'unreadable watch_time'
            ELSE 'unreadable timestamp' END AS reason,
       line
FROM csv_records
WHERE is_record AND (malformed OR bad_value)
