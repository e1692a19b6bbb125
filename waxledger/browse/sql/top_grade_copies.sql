-- All mint and near-mint copies.
SELECT *
FROM catalog_owned
WHERE condition IN ('NM', 'M')
