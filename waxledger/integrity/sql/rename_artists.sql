-- All albums after the artists have been renamed.
SELECT
    album_title, release_year, cover_url,
    coalesce(new_key[1], artist_name) AS artist_name,
    new_key IS NOT NULL AS renamed
FROM catalog_albums
LEFT JOIN applied_key_changes ON changed_table = 'artists' AND old_key = [artist_name]
