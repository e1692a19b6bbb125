-- How often a copy went from one condition straight to a different one.
WITH steps AS (
    SELECT
        lag(condition) OVER timeline AS old_condition,
        condition AS new_condition,
        lag(operation) OVER timeline <> 'DELETE' AND operation <> 'DELETE' AS stayed
    FROM copy_timeline
    WINDOW timeline AS (
        PARTITION BY user_name, album_title, release_year, format, edition_year, country
        ORDER BY version
    )
)
SELECT old_condition, new_condition, count(*) AS n_regrades
FROM steps
WHERE stayed AND old_condition IS DISTINCT FROM new_condition
GROUP BY ALL
