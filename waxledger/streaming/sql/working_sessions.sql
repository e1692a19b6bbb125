-- Each actor's runs of entries without a pause of more than 30 minutes.
WITH paused AS (
    SELECT *, changed_at - lag(changed_at) OVER (PARTITION BY actor ORDER BY changed_at) AS pause
    FROM audit_log
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > INTERVAL 30 MINUTES)
            OVER (PARTITION BY actor ORDER BY changed_at) AS session_no
    FROM paused
)
SELECT
    actor,
    min(changed_at) AS started_at,
    max(changed_at) AS ended_at,
    count(*) AS n_entries,
    count(*) FILTER (operation = 'DELETE') AS n_deletes
FROM numbered
GROUP BY actor, session_no
