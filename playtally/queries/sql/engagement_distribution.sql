-- uses: mart_user_engagement
SELECT engagement_level, count(*) AS user_count,
       100 * count(*) / (SELECT count(*) FROM mart_user_engagement) AS percent_of_all,
       100 * count(*) / sum(count(*)) OVER () AS percent_of_labelled,
       row_number() OVER (ORDER BY count(*) DESC, engagement_level)::INT AS rank
FROM mart_user_engagement
WHERE engagement_level IS NOT NULL
GROUP BY engagement_level
