-- uses: mart_watch_summary, mart_user_engagement, mart_genre_trends
WITH matches AS (
    SELECT (SELECT count(*) FROM movies WHERE movie_id = v.movie_id) AS m,
           (SELECT count(*) FROM users WHERE user_id = v.user_id) AS u
    FROM clean_watch_logs v
), weights AS (
    SELECT unnest(['watch_summary', 'user_engagement', 'genre_trends']) AS mart,
           unnest([greatest(m, 1) * greatest(u, 1), greatest(m, 1) * greatest(u * u, 1), m * u])
               AS weight
    FROM matches
), found AS (
    SELECT 'watch_summary' AS mart, count(*) AS n FROM mart_watch_summary
    UNION ALL
    SELECT 'user_engagement', coalesce(sum(watch_count), 0) FROM mart_user_engagement
    UNION ALL
    SELECT 'genre_trends', coalesce(sum(watch_count), 0) FROM mart_genre_trends
)
SELECT mart, (SELECT count(*) FROM watch_logs) AS log_rows,
       (SELECT count(*) FROM watch_logs WHERE user_id IS NULL OR movie_id IS NULL) AS dropped,
       count(*) FILTER (weight = 0) AS unmatched,
       coalesce(sum(weight - 1) FILTER (weight > 1), 0)::BIGINT AS surplus,
       n::BIGINT AS mart_viewings, n = coalesce(sum(weight), 0) AS balanced
FROM found
LEFT JOIN weights USING (mart)
GROUP BY mart, n
