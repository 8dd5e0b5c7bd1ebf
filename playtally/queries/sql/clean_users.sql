SELECT user_id, name, signup_date, coalesce(country, 'Unknown') AS country,
       coalesce(age_group, 'Unknown') AS age_group
FROM users
