-- uses: engagement_distribution, genre_scorecard, activity_summary, top_genre_by_country
SELECT 'engagement' AS section, rank AS position, engagement_level AS label,
       user_count::DOUBLE AS value, printf('%.1f%%', percent_of_labelled) AS display
FROM engagement_distribution
UNION ALL
SELECT 'content', rank, genre, watch_count, printf('%.1f%%', 100 * watch_completion)
FROM genre_scorecard
UNION ALL
SELECT 'activity', unnest([1, 2, 3, 4]),
       unnest(['Average Daily Active Users', 'Average Weekly Active Users',
               'Platform Stickiness (DAU/WAU)', 'Peak Viewing Hour']),
       unnest([avg_dau, avg_wau, stickiness, peak_hour]),
       unnest([printf('%.1f', avg_dau), printf('%.1f', avg_wau), printf('%.2f', stickiness),
               peak_hour || ':00'])
FROM activity_summary
UNION ALL
SELECT 'regional', row_number() OVER (ORDER BY country)::INT AS position, country, NULL, genre
FROM top_genre_by_country
QUALIFY position <= 4
