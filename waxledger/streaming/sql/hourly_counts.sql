-- Audit entries per hour, table and operation.
SELECT
    date_trunc('hour', changed_at) AS hour_start, table_name, operation,
    count(*) AS n_entries, max(changed_at) AS last_at
FROM audit_log
GROUP BY ALL
