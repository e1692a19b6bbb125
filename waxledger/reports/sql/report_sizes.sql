-- The number of rows in each of the twelve standing reports.
SELECT 1 AS report_no, 'report_track_counts' AS report, count(*) AS n_rows FROM track_counts
UNION ALL SELECT 2, 'report_owned_by_format', count(*) FROM owned_by_format
UNION ALL SELECT 3, 'report_longest_album', count(*) FROM longest_albums
UNION ALL SELECT 4, 'report_wishlist_artists', count(*) FROM wishlist_artists
UNION ALL SELECT 5, 'report_editions_in_range', count(*) FROM editions_in_range
UNION ALL SELECT 6, 'report_genre_artists', count(*) FROM genre_artists
UNION ALL SELECT 7, 'report_album_durations', count(*) FROM album_durations
UNION ALL SELECT 8, 'report_owned_if_wishing', count(*) FROM owned_if_wishing
UNION ALL SELECT 9, 'report_owned_by_condition', count(*) FROM owned_by_condition
UNION ALL SELECT 10, 'report_collection_stats', count(*) FROM collection_stats
UNION ALL SELECT 11, 'report_artist_editions', count(*) FROM artist_editions
UNION ALL SELECT 12, 'report_top_collectors', count(*) FROM top_collectors
