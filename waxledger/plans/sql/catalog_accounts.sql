-- One complete account per user name, as it is stored.
SELECT user_name, full_name, email, password
FROM raw_users
WHERE COLUMNS(*) IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY user_name ORDER BY full_name, email, password)
