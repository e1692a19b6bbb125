-- The accounts without their passwords.
SELECT user_name, full_name, email
FROM catalog_accounts
