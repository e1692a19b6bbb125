-- The ten albums with the most new wishers in each week.
SELECT
    week_start,
    row_number() OVER (
        PARTITION BY week_start ORDER BY n_wishers DESC, album_title, release_year
    )::INTEGER AS rank,
    album_title, release_year, n_wishers
FROM (
    SELECT
        date_trunc('week', changed_at)::DATE AS week_start, album_title, release_year,
        count(DISTINCT user_name) AS n_wishers
    FROM additions
    WHERE table_name = 'wishlist'
    GROUP BY ALL
)
QUALIFY rank <= 10
