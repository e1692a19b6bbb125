-- The rounded mean of the known edition years per country and format.
SELECT country, format, round(avg(edition_year))::INTEGER AS mean_year
FROM catalog_editions
WHERE edition_year > 0
GROUP BY ALL
