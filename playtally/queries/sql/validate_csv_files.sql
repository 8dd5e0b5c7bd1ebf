-- uses: csv_records
SELECT *, missing_columns + malformed + bad_values = 0 AS accepted
FROM (
    SELECT file_id, feed, count(*) FILTER (is_record) AS records,
           max(missing_columns)::INT AS missing_columns,
           count(*) FILTER (is_record AND r.malformed) AS malformed,
           count(*) FILTER (is_record AND NOT r.malformed AND bad_value) AS bad_values
    FROM csv_records r
    GROUP BY file_id, feed
)
