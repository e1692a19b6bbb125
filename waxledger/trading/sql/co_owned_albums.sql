-- Pairs of albums with at least five common owners.
WITH pairs (title_a, year_a, title_b, year_b, n_both) AS (
    SELECT a.album_title, a.release_year, b.album_title, b.release_year, count(*)
    FROM shelves AS a
    JOIN shelves AS b USING (user_name)
    WHERE (a.album_title, a.release_year) < (b.album_title, b.release_year)
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT
    pairs.*,
    n_both / a.n_owners AS confidence_ab,
    n_both / b.n_owners AS confidence_ba,
    n_both * (SELECT count(DISTINCT user_name) FROM shelves) / (a.n_owners * b.n_owners) AS lift
FROM pairs
JOIN album_supply AS a ON a.album_title = title_a AND a.release_year = year_a
JOIN album_supply AS b ON b.album_title = title_b AND b.release_year = year_b
