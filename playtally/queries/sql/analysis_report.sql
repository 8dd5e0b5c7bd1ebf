-- uses: engagement_distribution, watch_time_by_age, cohort_retention, genre_popularity
-- uses: genre_completion, top_content, activity_summary, countries_by_top_genre
SELECT 'engagement_stats' AS section, 'engagement_distribution' AS metric,
       engagement_level AS label, user_count::DOUBLE AS number_value, NULL::VARCHAR AS text_value
FROM engagement_distribution
UNION ALL
SELECT 'engagement_stats', 'age_watch_time', age_group, avg_watch_time, NULL FROM watch_time_by_age
UNION ALL
SELECT 'engagement_stats', 'cohort_retention', signup_month, retention_rate, NULL
FROM cohort_retention
UNION ALL
SELECT 'content_stats', 'genre_popularity', genre, watch_count, NULL
FROM genre_popularity WHERE rank <= 5
UNION ALL
SELECT 'content_stats', 'genre_completion', genre, watch_completion, NULL
FROM genre_completion WHERE rank <= 5
UNION ALL
SELECT 'content_stats', 'top_content',
       if(count(*) OVER (PARTITION BY title) > 1, title || ' (' || movie_id || ')', title),
       watch_time, NULL
FROM top_content WHERE rank <= 5
UNION ALL
SELECT 'activity_stats', unnest(['avg_dau', 'avg_wau', 'stickiness', 'peak_hour']), '',
       unnest([avg_dau, avg_wau, stickiness, peak_hour]), NULL
FROM activity_summary
UNION ALL
SELECT 'activity_stats', 'daily_pattern', day_of_week, views, NULL FROM weekday_views
UNION ALL
SELECT 'genre_country_stats', 'top_genre_by_country', country, NULL, genre FROM top_genre_by_country
UNION ALL
SELECT 'genre_country_stats', 'genre_countries', genre, NULL, country_list
FROM countries_by_top_genre
