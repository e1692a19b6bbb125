-- Per user: copies, and the oldest, newest and mean of their known release years.
SELECT
    user_name,
    count(*) AS n_editions,
    min(known_year) AS oldest_year,
    max(known_year) AS newest_year,
    round(avg(known_year))::INTEGER AS mean_year
FROM (SELECT user_name, if(release_year > 0, release_year, NULL) AS known_year FROM catalog_owned)
GROUP BY ALL
HAVING count(known_year) > 0
