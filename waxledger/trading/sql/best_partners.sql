-- Each user's three best partners among those who own at least two wished albums.
SELECT
    wisher AS user_name,
    row_number() OVER (PARTITION BY wisher ORDER BY n_albums DESC, owner)::INTEGER AS rank,
    owner AS partner_name,
    n_albums
FROM possible_asks
WHERE n_albums >= 2
QUALIFY rank <= 3
