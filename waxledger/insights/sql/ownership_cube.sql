-- Copies and owners by format, country and condition, with all subtotals.
SELECT
    grouping(format, country, condition)::INTEGER AS rolled_up,
    format, country, condition,
    count(*) AS n_copies,
    count(DISTINCT user_name) AS n_owners
FROM catalog_owned
GROUP BY CUBE (format, country, condition)
HAVING n_copies > 0
