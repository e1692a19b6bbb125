-- How much of each artist's discography each collector owns and still wants.
WITH owned AS (
    SELECT user_name, artist_name, count(*) AS n_owned
    FROM shelves NATURAL JOIN catalog_albums
    GROUP BY ALL
),
wanted AS (
    SELECT user_name, artist_name, count(*) AS n_wished
    FROM catalog_wishlist
    ANTI JOIN shelves USING (user_name, album_title, release_year)
    JOIN catalog_albums USING (album_title, release_year)
    GROUP BY ALL
)
SELECT
    user_name, artist_name, n_albums, n_owned,
    coalesce(n_wished, 0) AS n_wished,
    n_owned = n_albums AS complete
FROM owned
NATURAL LEFT JOIN wanted
NATURAL JOIN (SELECT artist_name, count(*) AS n_albums FROM catalog_albums GROUP BY ALL)
