-- Owned or wished albums that the catalog lacks, and the album of their year with the likest words.
WITH unknown AS (
    SELECT
        album_title, release_year, count(*) AS n_rows,
        list_distinct(regexp_extract_all(lower(nfc_normalize(album_title)), '[^ ]+')) AS words
    FROM (
        SELECT album_title, release_year FROM typed_owned
        UNION ALL SELECT album_title, release_year FROM typed_wishlist
    )
    ANTI JOIN catalog_albums USING (album_title, release_year)
    WHERE album_title IS NOT NULL AND release_year IS NOT NULL
    GROUP BY album_title, release_year
), listed AS (
    SELECT
        album_title AS title, release_year,
        list_distinct(regexp_extract_all(lower(nfc_normalize(album_title)), '[^ ]+')) AS other
    FROM catalog_albums
), candidates AS (
    SELECT
        album_title, release_year, title,
        len(list_intersect(words, other)) / len(list_distinct(words || other)) AS likeness
    FROM unknown
    JOIN listed USING (release_year)
    WHERE len(words) > 0 AND likeness >= 0.5
)
SELECT
    album_title, release_year, n_rows,
    count(title) AS n_candidates,
    first(title ORDER BY likeness DESC, title) AS matched_title,
    max(likeness) AS similarity
FROM unknown
LEFT JOIN candidates USING (album_title, release_year)
GROUP BY ALL
