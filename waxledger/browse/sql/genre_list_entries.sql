-- Each delivered genre list, once for each of its entries.
SELECT genres, n_rows, unnest(string_split(stripped, ',')) AS genre
FROM stripped_genre_lists
