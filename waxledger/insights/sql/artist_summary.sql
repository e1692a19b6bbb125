-- Each artist's albums, tracks, editions and active years.
WITH albums AS (
    SELECT
        artist_name, album_title, n_tracks, n_editions,
        if(release_year > 0, release_year, NULL) AS year,
        year - lag(year) OVER (PARTITION BY artist_name ORDER BY release_year) AS gap
    FROM catalog_albums
    NATURAL LEFT JOIN playing_times
    NATURAL LEFT JOIN edition_totals
)
SELECT
    artist_name,
    count(album_title) AS n_albums,
    coalesce(sum(n_tracks), 0)::BIGINT AS n_tracks,
    coalesce(sum(n_editions), 0)::BIGINT AS n_editions,
    min(year) AS first_year,
    max(year) AS last_year,
    max(nullif(gap, 0)) AS longest_gap
FROM catalog_artists
LEFT JOIN albums USING (artist_name)
GROUP BY artist_name
