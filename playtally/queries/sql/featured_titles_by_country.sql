-- uses: clean_watch_logs, clean_users, title_names
WITH seen AS (
    SELECT DISTINCT country, movie_id, title, user_id
    FROM clean_watch_logs
    JOIN title_names USING (movie_id)
    JOIN clean_users USING (user_id)
)
SELECT country,
       row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, movie_id)::INT AS rank,
       movie_id, title, count(*) AS viewers, count(*) / audience AS reach
FROM seen
JOIN (SELECT country, count(DISTINCT user_id) AS audience FROM seen GROUP BY country)
    USING (country)
GROUP BY country, movie_id, title, audience
QUALIFY rank <= 10
