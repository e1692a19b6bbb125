-- The audit log with date and time of day apart.
SELECT
    audit_id, table_name, operation, actor,
    changed_at::DATE AS change_date,
    strftime(changed_at, '%H:%M:%S.%f') AS change_time
FROM audit_log
