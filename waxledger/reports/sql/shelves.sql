-- The albums that each user owns, and in how many editions.
SELECT user_name, album_title, release_year, count(*) AS n_copies
FROM catalog_owned
GROUP BY ALL
