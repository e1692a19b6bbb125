-- The users with the most copies.
SELECT user_name, count(*) AS n_editions
FROM catalog_owned
GROUP BY user_name
QUALIFY 1 = rank() OVER (ORDER BY count(*) DESC)
