-- The users who own at least one copy.
SELECT user_name, full_name
FROM catalog_users
SEMI JOIN catalog_owned USING (user_name)
