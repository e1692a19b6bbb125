-- Complete editions that registered users own but the catalog lacks.
WITH claimed AS (
    SELECT
        album_title, release_year, format, edition_year, country,
        count(DISTINCT user_name) AS n_owners
    FROM typed_owned
    SEMI JOIN catalog_users USING (user_name)
    ANTI JOIN catalog_editions USING (album_title, release_year, format, edition_year, country)
    WHERE album_title IS NOT NULL AND release_year IS NOT NULL
        AND format IS NOT NULL AND edition_year IS NOT NULL AND country IS NOT NULL
    GROUP BY ALL
)
SELECT
    claimed.*,
    count(listed.edition_year) AS n_other_years,
    artist_name IS NOT NULL AS album_listed
FROM claimed
LEFT JOIN catalog_albums USING (album_title, release_year)
LEFT JOIN catalog_editions AS listed USING (album_title, release_year, format, country)
GROUP BY ALL
