-- The accounts of the person whose collection the reports are about.
SELECT user_name
FROM catalog_users
WHERE full_name = 'Ondrel Vázmira Quélmez'
