-- The edition feed with its year read as an integer.
SELECT
    * RENAME (edition_year AS edition_year_text),
    CASE WHEN regexp_full_match(edition_year, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
        THEN TRY_CAST(edition_year AS INTEGER) END AS edition_year
FROM raw_editions
