-- The usual owner's editions of the albums that the usual wisher wants.
SELECT album_title, release_year, format, edition_year, country
FROM catalog_owned
SEMI JOIN usual_owner USING (user_name)
SEMI JOIN usual_wishes USING (album_title, release_year)
WHERE release_year > 0
