-- The changes that get an audit entry; the entry's id is the stream's own choice.
SELECT DISTINCT change_id, table_name, operation, actor, changed_at
FROM collection_changes
WHERE operation IN ('INSERT', 'UPDATE', 'DELETE')
    AND length(table_name) <= 100
    AND length(actor) <= 100
