-- One row per album and untrimmed entry of its genre lists.
SELECT DISTINCT album_title, release_year, genre
FROM sound_album_rows,
    unnest(string_split(regexp_replace(genres, '[][&/'']', '', 'g'), ',')) AS entries (genre)
