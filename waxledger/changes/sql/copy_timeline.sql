-- Each copy's loaded row and counted changes in order, with the time of the next one.
SELECT
    *,
    count(change_id) OVER timeline AS version,
    lead(changed_at) OVER timeline AS next_changed_at
FROM (
    SELECT *, 'LOAD' AS operation FROM catalog_owned
    UNION ALL BY NAME
    SELECT * FROM counted_owned_changes
)
WINDOW timeline AS (
    PARTITION BY user_name, album_title, release_year, format, edition_year, country
    ORDER BY changed_at NULLS FIRST, change_id
)
