-- One row per registered user and catalog edition that they own.
SELECT
    user_name, album_title, release_year, format, edition_year, country,
    min(condition) AS condition
FROM typed_owned
SEMI JOIN catalog_users USING (user_name)
SEMI JOIN catalog_editions USING (album_title, release_year, format, edition_year, country)
GROUP BY ALL
