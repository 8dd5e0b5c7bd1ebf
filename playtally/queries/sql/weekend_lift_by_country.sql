-- uses: dated_viewings, clean_users
WITH calendar AS (
    SELECT isodow(date) > 5 AS weekend, count(DISTINCT date) AS days
    FROM dated_viewings
    GROUP BY ALL
), rates AS (
    SELECT country,
           count(*) FILTER (isodow(date) > 5) AS weekend_views,
           count(*) FILTER (isodow(date) <= 5) AS workday_views,
           weekend_views / (SELECT days FROM calendar WHERE weekend) AS weekend_per_day,
           workday_views / (SELECT days FROM calendar WHERE NOT weekend) AS workday_per_day
    FROM dated_viewings
    JOIN clean_users USING (user_id)
    GROUP BY country
)
SELECT *, weekend_per_day / nullif(workday_per_day, 0) AS lift FROM rates
