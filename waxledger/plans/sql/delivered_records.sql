-- Every delivered line below a header, with its status and all its values.
-- Cut at its quotes, a field alternates between outside and inside. An empty outside piece
-- between two inside ones is a doubled quote.
SELECT
    file_id, line_no, feed, sent_at,
    CASE
        WHEN len(string_split(line, '"')) % 2 = 0 THEN 'open_quote'
        WHEN len(written) <> n_fields THEN 'field_count'
        ELSE 'ok' END AS status,
    [
        CASE WHEN pieces <> ['NULL'] THEN array_to_string(
            [
                if(piece = '' AND i % 2 = 1 AND i NOT IN (1, len(pieces)), '"', piece)
                FOR piece, i IN pieces
            ],
            ''
        ) END
        FOR pieces IN [string_split(field, '"') FOR field IN written]
    ] AS fields
FROM (
    SELECT *, regexp_extract_all(line || ';', '((?:[^;"]|"[^"]*")*);', 1) AS written
    FROM feed_lines
    WHERE line_no > 1
)
JOIN (
    VALUES
        ('albums', 8), ('tracks', 3), ('editions', 4), ('users', 4), ('owned', 7), ('wishlist', 3)
) AS layouts (feed, n_fields) USING (feed)
