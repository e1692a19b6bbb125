-- The answer to every request for a new key.
WITH tested AS (
    SELECT r.*, CASE
        WHEN present.key IS NULL THEN 'missing'
        WHEN list_count(new_key) < len(new_key) OR taken.key IS NOT NULL THEN 'conflict'
        WHEN r.table_name = 'editions' AND album.key IS NULL THEN 'no_parent'
        WHEN r.table_name = 'albums'
            AND old_key IN (SELECT key[:2] FROM parent_keys WHERE table_name = 'editions')
            THEN 'blocked'
        END AS refusal
    FROM requested_keys AS r
    LEFT JOIN parent_keys AS present ON present.table_name = r.table_name AND present.key = old_key
    LEFT JOIN parent_keys AS taken ON taken.table_name = r.table_name AND taken.key = new_key
    LEFT JOIN parent_keys AS album ON album.table_name = 'albums' AND album.key = new_key[:2]
    WHERE operation = 'UPDATE'
)
SELECT request_id, table_name, old_key, new_key, CASE
    WHEN refusal IS NOT NULL THEN refusal
    WHEN count(DISTINCT new_key) OVER (PARTITION BY table_name, refusal, old_key) > 1
        OR count(DISTINCT old_key) OVER (PARTITION BY table_name, refusal, new_key) > 1
        THEN 'ambiguous'
    ELSE 'applied' END AS status
FROM tested
