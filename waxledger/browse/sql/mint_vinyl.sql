-- All vinyl copies of the best grade.
SELECT * EXCLUDE (condition)
FROM catalog_owned
WHERE format = 'Vinyl' AND condition = 'M'
