-- Owners against wishers for every album.
SELECT
    album_title, release_year,
    coalesce(n_editions, 0) AS n_editions,
    coalesce(n_copies, 0) AS n_copies,
    coalesce(n_owners, 0) AS n_owners,
    coalesce(n_wishers, 0) AS n_wishers,
    coalesce(n_unmet, 0) AS n_unmet,
    coalesce(n_unmet, 0) / album_supply.n_owners AS demand_ratio
FROM catalog_albums
NATURAL LEFT JOIN edition_totals
NATURAL LEFT JOIN album_supply
NATURAL LEFT JOIN (
    SELECT album_title, release_year, count(*) AS n_wishers, count(*) - count(n_copies) AS n_unmet
    FROM catalog_wishlist NATURAL LEFT JOIN shelves
    GROUP BY ALL
)
