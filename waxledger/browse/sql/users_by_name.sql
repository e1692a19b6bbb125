-- The users whose full name fits the usual pattern.
SELECT user_name, full_name
FROM catalog_users
WHERE full_name LIKE '%Qu_lmez V_zmira%'
