-- uses: csv_records
SELECT file_id, line_no, texts[1] AS movie_id, texts[2] AS title, texts[3] AS genre,
       texts[4] AS duration, try_cast(texts[5] AS INT) AS release_year
FROM csv_records
WHERE feed = 'movies' AND is_record AND NOT malformed AND NOT bad_value
