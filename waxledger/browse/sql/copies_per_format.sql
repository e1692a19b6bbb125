-- Per format: all copies, and those with a stated condition.
SELECT format, count(*) AS n_copies, count(condition) AS n_graded
FROM catalog_owned
GROUP BY ALL
