-- The album feed with its year read as an integer.
SELECT
    * RENAME (release_year AS release_year_text),
    CASE WHEN regexp_full_match(release_year, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
        THEN TRY_CAST(release_year AS INTEGER) END AS release_year
FROM raw_albums
