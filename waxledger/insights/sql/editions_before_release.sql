-- Albums with editions of a known year before their release.
SELECT album_title, release_year, first_edition_year, n_early, n_editions
FROM (
    SELECT album_title, release_year, min(edition_year) AS first_edition_year, count(*) AS n_early
    FROM catalog_editions
    WHERE edition_year > 0 AND edition_year < release_year
    GROUP BY ALL
)
NATURAL JOIN edition_totals
