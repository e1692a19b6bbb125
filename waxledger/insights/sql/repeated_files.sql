-- Files with the same records as a file that was sent before.
WITH files AS (
    SELECT
        file_id, feed, min(sent_at) AS sent_at, count(*) AS n_records,
        list((line_no, line) ORDER BY line_no) AS records
    FROM feed_lines
    WHERE line_no > 1
    GROUP BY ALL
)
SELECT
    * EXCLUDE (records),
    first_value(file_id) OVER (PARTITION BY feed, records ORDER BY sent_at, file_id)
        AS first_file_id
FROM files
QUALIFY file_id <> first_file_id
