-- The combinations of country and format in which anything was issued.
SELECT DISTINCT country, format
FROM catalog_editions
