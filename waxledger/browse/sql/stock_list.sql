-- The usual owner's copies, if the usual wisher has any wish.
SELECT *
FROM catalog_owned
SEMI JOIN usual_owner USING (user_name)
WHERE (SELECT count(*) FROM usual_wishes) > 0
