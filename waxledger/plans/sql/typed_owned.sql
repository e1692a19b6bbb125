-- The ownership feed with both years read as integers.
SELECT
    * RENAME (release_year AS release_year_text, edition_year AS edition_year_text),
    CASE WHEN regexp_full_match(release_year, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
        THEN TRY_CAST(release_year AS INTEGER) END AS release_year,
    CASE WHEN regexp_full_match(edition_year, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
        THEN TRY_CAST(edition_year AS INTEGER) END AS edition_year
FROM raw_owned
