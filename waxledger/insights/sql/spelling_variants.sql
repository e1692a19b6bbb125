-- Albums of one year whose titles differ only in case, spacing or Unicode form.
-- lower() maps letter by letter here, so it misses the rules for a final sigma and a dotted I.
SELECT
    album_title, release_year,
    min(album_title) OVER spelling AS group_title,
    count(*) OVER spelling AS n_variants
FROM catalog_albums
WINDOW spelling AS (
    PARTITION BY
        release_year, regexp_replace(trim(lower(nfc_normalize(album_title)), ' '), ' +', ' ', 'g')
)
QUALIFY n_variants > 1
