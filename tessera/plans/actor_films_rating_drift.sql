-- Re-scraped credits whose rows disagree on votes or rating.
SELECT actorid, filmid, count(*) AS n_rows, min(votes) AS min_votes, max(votes) AS max_votes,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM actor_films
GROUP BY actorid, filmid
HAVING min(votes) <> max(votes) OR min(rating) <> max(rating)
