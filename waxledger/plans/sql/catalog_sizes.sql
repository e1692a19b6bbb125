-- The number of rows in each catalog table.
SELECT 'artists' AS table_name, count(*) AS n_rows FROM catalog_artists
UNION ALL SELECT 'albums', count(*) FROM catalog_albums
UNION ALL SELECT 'genres', count(*) FROM catalog_genres
UNION ALL SELECT 'tracks', count(*) FROM catalog_tracks
UNION ALL SELECT 'editions', count(*) FROM catalog_editions
UNION ALL SELECT 'users', count(*) FROM catalog_users
UNION ALL SELECT 'owned', count(*) FROM catalog_owned
UNION ALL SELECT 'wishlist', count(*) FROM catalog_wishlist
