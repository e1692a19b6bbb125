-- The copies present at the end of each day, from the first change to the last.
WITH spans AS (
    SELECT valid_from::DATE AS first_day, valid_to::DATE AS last_day, count(*) AS n
    FROM owned_history
    GROUP BY ALL
)
SELECT
    day,
    (SELECT sum(if(first_day = day, n, 0) - if(last_day = day, n, 0)) FROM spans)::BIGINT
        AS net_change,
    (SELECT sum(if(first_day > day OR last_day <= day, 0, n)) FROM spans)::BIGINT AS n_copies
FROM (
    SELECT unnest(generate_series(min(busy_day), max(busy_day), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT first_day AS busy_day FROM spans UNION SELECT last_day FROM spans)
)
