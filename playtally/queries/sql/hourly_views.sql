-- uses: mart_watch_summary
SELECT hour, hour || ':00' AS hour_label, count(*) AS views,
       row_number() OVER (ORDER BY count(*) DESC, hour) = 1 AS is_peak
FROM (SELECT hour(timestamp)::INT AS hour FROM mart_watch_summary WHERE timestamp IS NOT NULL)
GROUP BY hour
