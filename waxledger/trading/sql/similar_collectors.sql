-- Pairs of users with five albums or more who share at least half of the albums of either.
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY user_name) AS size
    FROM shelves
    QUALIFY size >= 5
)
SELECT
    a.user_name AS user_a,
    b.user_name AS user_b,
    count(*) AS n_shared,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized AS a
JOIN sized AS b USING (album_title, release_year)
WHERE a.user_name < b.user_name
GROUP BY a.user_name, b.user_name, a.size, b.size
HAVING similarity >= 0.5
