-- The copies and the distinct owners of each album that anyone owns.
SELECT album_title, release_year, count(*) AS n_copies, count(DISTINCT user_name) AS n_owners
FROM catalog_owned
GROUP BY ALL
