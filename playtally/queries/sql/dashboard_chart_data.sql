-- uses: top_genres_with_others, genre_completion, top_content, weekly_stickiness
-- uses: hourly_views, weekday_views, countries_by_top_genre
SELECT 'genre_popularity' AS chart, genre AS x, '' AS series, watch_count::DOUBLE AS value
FROM top_genres_with_others
UNION ALL
SELECT 'genre_completion_rate', genre, '', watch_completion FROM genre_completion WHERE rank <= 7
UNION ALL
SELECT 'top_movies', title, movie_id, watch_time FROM top_content
UNION ALL
SELECT 'dau_trend', date::VARCHAR, '', daily_active_users FROM mart_daily_active_users
UNION ALL
SELECT 'wau_trend', week_label, '', weekly_active_users FROM weekly_stickiness
UNION ALL
SELECT 'stickiness_trend', week_label, '', stickiness FROM weekly_stickiness
UNION ALL
SELECT 'hourly_activity', hour::VARCHAR, '', views FROM hourly_views
UNION ALL
SELECT 'daily_activity', day_of_week, '', views FROM weekday_views
UNION ALL
SELECT 'genre_country_heatmap', country, genre, coalesce(popularity_score, 0)
FROM (
    SELECT country, unnest((SELECT list(DISTINCT genre) FROM mart_genre_trends)) AS genre
    FROM top_genre_by_country
)
LEFT JOIN mart_genre_trends USING (country, genre)
UNION ALL
SELECT 'top_genre_by_country', country, genre, popularity_score FROM top_genre_by_country
UNION ALL
SELECT 'genre_country_dominance', genre, '', country_count FROM countries_by_top_genre
