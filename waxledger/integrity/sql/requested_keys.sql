-- The old and the new key of every request, as lists of texts of the table's key length.
SELECT
    request_id, table_name, operation,
    [old_name, old_release_year::TEXT, old_format, old_edition_year::TEXT, old_country][:width]
        AS old_key,
    [new_name, new_release_year::TEXT, new_format, new_edition_year::TEXT, new_country][:width]
        AS new_key
FROM key_requests
JOIN (
    VALUES ('users', 1), ('artists', 1), ('albums', 2), ('editions', 5)
) AS widths (table_name, width) USING (table_name)
