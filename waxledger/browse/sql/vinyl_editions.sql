-- The vinyl editions.
SELECT *
FROM catalog_editions
WHERE format = 'Vinyl'
