-- uses: clean_users
SELECT user_id, name, signup_date, coalesce(country, 'Unknown') AS country,
       coalesce(age_group, 'Unknown') AS age_group, changed_at
FROM user_updates
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) = 1
    AND NOT deleted
UNION ALL
SELECT *, NULL FROM clean_users ANTI JOIN user_updates USING (user_id)
