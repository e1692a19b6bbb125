-- The usual owner's copies, once per edition of their album, if the usual wisher has any wish.
SELECT album_title, release_year
FROM catalog_owned
SEMI JOIN usual_owner USING (user_name)
JOIN catalog_editions USING (album_title, release_year)
WHERE release_year > 0 AND (SELECT count(*) FROM usual_wishes) > 0
