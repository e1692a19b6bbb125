-- The number of rows per feed and outcome.
SELECT feed, outcome, count(*) AS n_rows
FROM row_outcomes
GROUP BY ALL
