-- The well-formed and the malformed lines of every file of a known feed.
SELECT
    file_id, feed,
    count(*) FILTER (status = 'ok') AS n_staged,
    count(*) FILTER (status = 'open_quote') AS n_open_quote,
    count(*) FILTER (status = 'field_count') AS n_field_count
FROM feed_lines
LEFT JOIN delivered_records USING (file_id, feed, line_no)
WHERE feed IN ('albums', 'tracks', 'editions', 'users', 'owned', 'wishlist')
GROUP BY ALL
