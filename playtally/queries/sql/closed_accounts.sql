SELECT user_id FROM user_updates GROUP BY user_id HAVING arg_max(deleted, (changed_at, update_id))
