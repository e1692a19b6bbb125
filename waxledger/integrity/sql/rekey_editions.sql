-- All copies after the keys of editions have been corrected.
SELECT
    user_name,
    coalesce(new_key[1], album_title) AS album_title,
    coalesce(new_key[2]::INTEGER, release_year) AS release_year,
    coalesce(new_key[3], format) AS format,
    coalesce(new_key[4]::INTEGER, edition_year) AS edition_year,
    coalesce(new_key[5], country) AS country,
    condition,
    new_key IS NOT NULL AS rekeyed
FROM catalog_owned
LEFT JOIN applied_key_changes
    ON changed_table = 'editions'
    AND old_key = [album_title, release_year::TEXT, format, edition_year::TEXT, country]
