-- For every wish, the copies that others hold and the best of them.
SELECT
    w.user_name, w.album_title, w.release_year,
    count(o.user_name) OVER wish AS n_offers,
    o.user_name AS owner_name,
    format, edition_year, country, condition
FROM catalog_wishlist AS w
LEFT JOIN catalog_owned AS o
    ON o.album_title = w.album_title
    AND o.release_year = w.release_year
    AND o.user_name <> w.user_name
WINDOW wish AS (PARTITION BY w.user_name, w.album_title, w.release_year)
QUALIFY 1 = row_number() OVER (
    wish
    ORDER BY
        list_position(['M', 'NM', 'EX', 'VG+', 'VG', 'G', 'F'], condition) NULLS LAST,
        o.user_name, format, edition_year, country
)
