-- Each spelling of an edition year, and how it is read.
SELECT edition_year_text AS edition_year, count(*) AS n_rows, min(e.edition_year) AS year
FROM typed_editions AS e
GROUP BY edition_year_text
