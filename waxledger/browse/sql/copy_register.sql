-- Each copy with its owner and its artist.
SELECT
    full_name, user_name, album_title, release_year, format, edition_year, country,
    artist_name, artist_url
FROM catalog_owned NATURAL JOIN catalog_users NATURAL JOIN album_links
