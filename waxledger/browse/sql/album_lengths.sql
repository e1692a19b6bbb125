-- The playing time of every album that has tracks.
SELECT album_title, release_year, total_seconds
FROM playing_times
