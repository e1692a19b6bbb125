-- What becomes of each row of the six feeds.
SELECT 'albums' AS feed, CASE
    WHEN album_title || release_year_text || artist_name IS NULL THEN 'bad_null'
    WHEN release_year IS NULL THEN 'bad_number'
    ELSE 'accepted' END AS outcome,
    [
        album_id, album_title, release_year_text, artist_id, artist_name, artist_url, genres,
        cover_url
    ] AS fields
FROM typed_albums
UNION ALL
SELECT 'tracks', CASE
    WHEN (album_id IN (SELECT album_id FROM sound_album_rows)) IS NOT TRUE THEN 'skipped_unknown'
    WHEN coalesce(track_title, '') = '' OR duration IS NULL THEN 'skipped_incomplete'
    WHEN duration_seconds IS NULL THEN 'bad_number'
    ELSE 'accepted' END,
    [album_id, track_title, duration]
FROM typed_tracks
UNION ALL
SELECT 'editions', CASE
    WHEN (album_id IN (SELECT album_id FROM sound_album_rows)) IS NOT TRUE THEN 'skipped_unknown'
    WHEN edition_year_text || country || format IS NULL THEN 'bad_null'
    WHEN edition_year IS NULL THEN 'bad_number'
    ELSE 'accepted' END,
    [album_id, edition_year_text, country, format]
FROM typed_editions
UNION ALL
SELECT 'users', if(full_name || user_name || email || password IS NULL, 'bad_null', 'accepted'),
    [full_name, user_name, email]
FROM raw_users
UNION ALL
SELECT 'owned', CASE
    WHEN u.user_name IS NULL THEN 'skipped_unknown'
    WHEN o.album_title || release_year_text || edition_year_text || o.country || o.format IS NULL
        THEN 'bad_null'
    WHEN o.release_year IS NULL OR o.edition_year IS NULL THEN 'bad_number'
    WHEN e.album_title IS NULL THEN 'bad_parent'
    ELSE 'accepted' END,
    [user_name, album_title, release_year_text, edition_year_text, country, format, condition]
FROM typed_owned AS o
LEFT JOIN catalog_users AS u USING (user_name)
LEFT JOIN catalog_editions AS e USING (album_title, release_year, format, edition_year, country)
UNION ALL
SELECT 'wishlist', CASE
    WHEN u.user_name IS NULL THEN 'skipped_unknown'
    WHEN w.album_title || release_year_text IS NULL THEN 'bad_null'
    WHEN w.release_year IS NULL THEN 'bad_number'
    WHEN a.album_title IS NULL THEN 'bad_parent'
    ELSE 'accepted' END,
    [user_name, album_title, release_year_text]
FROM typed_wishlist AS w
LEFT JOIN catalog_users AS u USING (user_name)
LEFT JOIN catalog_albums AS a USING (album_title, release_year)
