-- The distinct key changes that go through.
SELECT DISTINCT table_name AS changed_table, old_key, new_key
FROM key_change_verdicts
WHERE status = 'applied'
