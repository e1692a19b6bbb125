-- The earliest edition of each album. Unknown years come last.
SELECT album_title, release_year, edition_year, format, country
FROM catalog_editions
QUALIFY 1 = row_number() OVER (
    PARTITION BY album_title, release_year ORDER BY edition_year <= 0, edition_year, format, country
)
