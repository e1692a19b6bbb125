-- Every album that survives the merging of spellings, with all that then refers to it.
WITH fates AS (
    SELECT
        album_title, release_year,
        first(album_title) OVER (
            PARTITION BY release_year, coalesce(group_title, album_title)
            ORDER BY count(user_name) DESC, album_title
        ) AS survivor
    FROM catalog_albums
    LEFT JOIN spelling_variants USING (album_title, release_year)
    LEFT JOIN catalog_owned USING (album_title, release_year)
    GROUP BY album_title, release_year, group_title
), children AS (
    SELECT album_title, release_year, 'album' AS kind, [album_title] AS rest, 0 AS seconds
    FROM catalog_albums
    UNION ALL SELECT album_title, release_year, 'genre', [genre], 0 FROM catalog_genres
    UNION ALL SELECT album_title, release_year, 'track', [track_title], duration_seconds
    FROM catalog_tracks
    UNION ALL SELECT album_title, release_year, 'edition', [format, edition_year::TEXT, country], 0
    FROM catalog_editions
    UNION ALL SELECT
        album_title, release_year, 'copy', [user_name, format, edition_year::TEXT, country], 0
    FROM catalog_owned
    UNION ALL SELECT album_title, release_year, 'wish', [user_name], 0 FROM catalog_wishlist
), united AS (
    SELECT survivor AS album_title, release_year, kind, min(seconds) AS seconds
    FROM children
    JOIN fates USING (album_title, release_year)
    GROUP BY survivor, release_year, kind, rest
)
SELECT
    album_title, release_year, artist_name,
    count(*) FILTER (kind = 'album') - 1 AS n_merged,
    count(*) FILTER (kind = 'genre') AS n_genres,
    count(*) FILTER (kind = 'track') AS n_tracks,
    count(*) FILTER (kind = 'edition') AS n_editions,
    count(*) FILTER (kind = 'copy') AS n_copies,
    count(*) FILTER (kind = 'wish') AS n_wishes,
    sum(seconds)::BIGINT AS total_seconds
FROM united
JOIN catalog_albums USING (album_title, release_year)
GROUP BY album_title, release_year, artist_name
