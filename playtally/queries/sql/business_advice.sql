-- uses: mart_watch_summary, mart_user_engagement, mart_genre_trends, mart_daily_active_users
-- uses: hourly_views
WITH titles AS (
    SELECT genre, sum(watch_time) AS minutes FROM mart_watch_summary GROUP BY genre, movie_id
), signups AS (
    SELECT user_id, min(signup_date)::DATE AS signup
    FROM mart_user_engagement WHERE days_since_signup >= 120 GROUP BY user_id
), observations(topic, subject, value) AS (
    SELECT 'acquisition', genre, watch_completion FROM mart_watch_summary
    UNION ALL SELECT 'originals', genre, minutes FROM titles
    UNION ALL SELECT 'age_groups', age_group, watch_time FROM mart_user_engagement
    UNION ALL SELECT 'promotions', dayname(date), daily_active_users FROM mart_daily_active_users
    UNION ALL
    SELECT 'retention', strftime(signup, '%Y-%m'),
           (NOT bool_or(timestamp::DATE - signup BETWEEN 90 AND 119))::INT
    FROM mart_watch_summary JOIN signups USING (user_id)
    GROUP BY user_id, signup HAVING bool_or(timestamp::DATE - signup BETWEEN 0 AND 29)
), means AS (
    SELECT topic, subject, avg(value) AS figure, count(value) AS support
    FROM observations WHERE subject IS NOT NULL
    GROUP BY topic, subject HAVING isfinite(figure)
), prime_hours AS (
    SELECT hour(timestamp) AS prime_hour FROM mart_watch_summary WHERE timestamp IS NOT NULL
    GROUP BY user_id, prime_hour
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, prime_hour) = 1
), counts(topic, subject, support) AS (
    SELECT 'engagement', engagement_level, count(*) FROM mart_user_engagement GROUP BY 2
    UNION ALL SELECT 'delivery', hour_label, views FROM hourly_views
    UNION ALL SELECT 'notifications', prime_hour || ':00', count(*) FROM prime_hours GROUP BY 2
), ages AS (
    SELECT user_id, min(age_group) AS age_group FROM mart_user_engagement GROUP BY user_id
), cells(topic, genre, audience, support) AS (
    SELECT 'regions', genre, ' in ' || country, watch_count FROM mart_genre_trends
    UNION ALL
    SELECT 'discovery', genre, ' to ages ' || age_group, count(*)
    FROM mart_watch_summary JOIN ages USING (user_id)
    WHERE genre IS NOT NULL AND age_group IS NOT NULL GROUP BY genre, age_group
), candidates(topic, subject, figure, support, merit) AS (
    SELECT topic, subject, figure, support,
           (figure - sum(figure * support) OVER alike / sum(support) OVER alike)
           * support / (support + avg(support) OVER alike) * if(topic = 'age_groups', -1, 1)
    FROM means WINDOW alike AS (PARTITION BY topic)
    UNION ALL
    SELECT topic, subject, support / sum(support) OVER (PARTITION BY topic), support, support
    FROM counts
    UNION ALL
    SELECT topic, genre || audience,
           support - sum(support) OVER (PARTITION BY topic, genre)
                   / sum(support) OVER (PARTITION BY topic)
                   * sum(support) OVER (PARTITION BY topic, audience) AS surplus,
           support, surplus
    FROM cells
), wordings(topic, is_share, wording) AS (VALUES
    ('acquisition', true, 'License more %s: a play covers %s of the movie.'),
    ('originals', false, 'Commission %s: it draws %s minutes per title.'),
    ('regions', false, 'Feature %s: %s viewings more than its usual share.'),
    ('discovery', false, 'Suggest %s: %s viewings more than its usual share.'),
    ('engagement', true, 'Aim campaigns at %s users: they are %s of all viewers.'),
    ('age_groups', false, 'Find titles for ages %s: only %s minutes each.'),
    ('retention', true,
     'Win back %s signups: %s of their first month''s viewers were gone in the fourth.'),
    ('delivery', true, 'Size delivery for %s: %s of plays start then.'),
    ('notifications', true, 'Send notifications before %s: it is the usual hour of %s of viewers.'),
    ('promotions', false, 'Run promotions on %s: %s users watch on average.')
)
SELECT topic, subject, figure, support,
       printf(wording, subject,
              if(is_share, printf('%.1f%%', figure * 100), printf('%.0f', figure))) AS advice
FROM candidates JOIN wordings USING (topic)
WHERE (topic <> 'engagement' OR subject = 'Light') AND (topic <> 'retention' OR figure > 0)
QUALIFY row_number() OVER (PARTITION BY topic ORDER BY round(merit, 9) DESC, subject) = 1
