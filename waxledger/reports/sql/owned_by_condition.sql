-- The mint and near-mint copies, both years known, of people whose name fits the usual pattern.
SELECT full_name, album_title, release_year, format, edition_year, country, condition
FROM catalog_owned
JOIN (FROM catalog_users WHERE full_name LIKE '%Qu_lmez V_zmira%') USING (user_name)
WHERE condition IN ('NM', 'M') AND least(release_year, edition_year) > 0
