-- The ten most owned albums of each genre and decade, with ties.
SELECT
    genre,
    release_year // 10 * 10 AS decade,
    album_title, release_year, n_owners,
    rank() OVER (PARTITION BY genre, decade ORDER BY n_owners DESC)::INTEGER AS rank
FROM album_supply
JOIN trimmed_genres USING (album_title, release_year)
WHERE release_year > 0
QUALIFY rank <= 10
