-- The albums on the most wishlists.
SELECT album_title, release_year, count(*) AS n_wishers
FROM catalog_wishlist
GROUP BY album_title, release_year
QUALIFY 1 = rank() OVER (ORDER BY count(*) DESC)
