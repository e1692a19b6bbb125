-- The answer to every request for a new album key, with the tracks and wishes that follow.
SELECT
    request_id,
    status,
    (status = 'applied')::BIGINT * (
        SELECT count(*) FROM catalog_tracks WHERE [album_title, release_year::TEXT] = old_key
    ) AS n_tracks,
    (status = 'applied')::BIGINT * (
        SELECT count(*) FROM catalog_wishlist WHERE [album_title, release_year::TEXT] = old_key
    ) AS n_wishes
FROM key_change_verdicts
WHERE table_name = 'albums'
