-- The delivered records without passwords, and without the values of malformed lines.
SELECT
    file_id, line_no, feed, status,
    CASE WHEN status = 'ok' THEN if(feed = 'users', fields[1:3], fields) END AS fields
FROM delivered_records
