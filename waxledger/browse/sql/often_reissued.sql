-- The albums with more than five editions.
SELECT *
FROM edition_totals
WHERE n_editions > 5
