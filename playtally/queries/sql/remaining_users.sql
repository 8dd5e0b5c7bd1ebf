-- uses: closed_accounts
SELECT * FROM users ANTI JOIN closed_accounts USING (user_id)
