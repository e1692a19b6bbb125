-- The usual owner's vinyl of known edition year.
SELECT format, album_title, country, edition_year
FROM catalog_owned
SEMI JOIN usual_owner USING (user_name)
WHERE format = 'Vinyl' AND edition_year > 0
