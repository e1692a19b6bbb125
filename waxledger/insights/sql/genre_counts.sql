-- How many albums of each genre each user owns.
SELECT user_name, genre, count(*) AS n_albums
FROM shelves NATURAL JOIN trimmed_genres
GROUP BY ALL
