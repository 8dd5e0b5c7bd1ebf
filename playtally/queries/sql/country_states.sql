-- uses: clean_users
SELECT user_id, '-infinity'::TIMESTAMP AS since, min(country) AS country
FROM clean_users
WHERE user_id IS NOT NULL
GROUP BY user_id
UNION ALL
SELECT user_id, changed_at, if(deleted, NULL, coalesce(country, 'Unknown'))
FROM user_updates
QUALIFY row_number() OVER (PARTITION BY user_id, changed_at ORDER BY update_id DESC) = 1
