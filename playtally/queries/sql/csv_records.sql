-- uses: missing_markers
-- Every line with the texts of its feed's five columns, in the declared order, and its faults.
WITH split AS (
    SELECT *,
           CASE WHEN line <> '' AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+')
           THEN [
               if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] END AS fields,
           CASE feed
               WHEN 'watch_logs' THEN ['user_id', 'movie_id', 'watch_time', 'device', 'timestamp']
               WHEN 'movies' THEN ['movie_id', 'title', 'genre', 'duration', 'release_year']
               WHEN 'users' THEN ['user_id', 'name', 'signup_date', 'country', 'age_group']
           END AS wanted,
           (SELECT list(marker) FROM missing_markers) AS markers
    FROM csv_lines
), bound AS (
    SELECT r.file_id, r.feed, r.line_no, r.line, r.line_no > 1 AND r.line <> '' AS is_record,
           len([w FOR w IN r.wanted IF list_position(h.fields, w) IS NULL]) AS missing_columns,
           CASE WHEN h.fields IS NULL THEN 'no readable header'
                WHEN r.fields IS NULL THEN 'open or stray quote'
                WHEN len(r.fields) > len(h.fields) THEN 'too many fields' END AS malformation,
           malformation IS NOT NULL AS malformed,
           [if(list_contains(r.markers, t), NULL, t)
            FOR t IN [r.fields[list_position(h.fields, w)] FOR w IN r.wanted]] AS texts
    FROM split r
    LEFT JOIN split h ON h.file_id = r.file_id AND h.feed = r.feed AND h.line_no = 1
    WHERE r.wanted IS NOT NULL
), typed AS (
    SELECT *,
           CASE feed WHEN 'watch_logs' THEN texts[5] WHEN 'users' THEN texts[3] END AS time_text,
           CASE feed WHEN 'watch_logs' THEN regexp_full_match(texts[3], '-?[0-9]+(\.[0-9]+)?')
                     WHEN 'movies' THEN regexp_full_match(texts[5], '[0-9]{1,4}') END AS number_fits
    FROM bound
)
SELECT *,
       number_fits IS FALSE OR time_text IS NOT NULL AND NOT (
           regexp_full_match(time_text,
                             '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
           AND time_text >= '0001' AND try_cast(time_text AS TIMESTAMP) IS NOT NULL
       ) AS bad_value
FROM typed
