-- The wishes of the person whom the exchange reports are for.
SELECT album_title, release_year
FROM catalog_wishlist
JOIN catalog_users USING (user_name)
WHERE full_name = 'Ysolvia Brénzal Tóvrez'
