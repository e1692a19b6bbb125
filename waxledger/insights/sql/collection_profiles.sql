-- One profile per user.
SELECT
    user_name,
    coalesce(sum(n_copies), 0)::BIGINT AS n_editions,
    count(album_title) AS n_albums,
    count(DISTINCT artist_name) AS n_artists,
    coalesce(sum(total_seconds), 0)::BIGINT AS total_seconds,
    (SELECT count(*) FROM catalog_wishlist AS w WHERE w.user_name = u.user_name) AS n_wishes,
    (
        SELECT first(genre ORDER BY g.n_albums DESC, genre)
        FROM genre_counts AS g WHERE g.user_name = u.user_name
    ) AS top_genre
FROM catalog_users AS u
NATURAL LEFT JOIN shelves
NATURAL LEFT JOIN catalog_albums
NATURAL LEFT JOIN playing_times
GROUP BY u.user_name
