-- Each delivered genre list, and what is left without its punctuation.
SELECT genres, count(*) AS n_rows, regexp_replace(genres, '[][&/'']', '', 'g') AS stripped
FROM raw_albums
GROUP BY genres
