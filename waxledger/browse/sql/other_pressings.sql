-- Each copy of the usual owner beside every edition of its album.
SELECT
    o.* EXCLUDE (condition),
    e.format AS listed_format,
    e.edition_year AS listed_edition_year,
    e.country AS listed_country
FROM catalog_owned AS o
SEMI JOIN usual_owner USING (user_name)
JOIN catalog_editions AS e USING (album_title, release_year)
