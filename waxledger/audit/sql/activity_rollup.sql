-- Entries and actors by day, table and operation, with subtotals.
SELECT
    (3 - grouping(change_date) - grouping(table_name) - grouping(operation))::INTEGER AS level,
    change_date, table_name, operation,
    count(*) AS n_entries,
    count(DISTINCT actor) AS n_actors
FROM (SELECT *, changed_at::DATE AS change_date FROM audit_log)
GROUP BY ROLLUP (change_date, table_name, operation)
HAVING n_entries > 0
