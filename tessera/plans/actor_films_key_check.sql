-- Actor-film pairs on more than one row, with distinct whole rows among them.
SELECT actorid, filmid, count(*) AS n_rows,
       count(DISTINCT {'a': actor, 'f': film, 'y': year, 'v': votes, 'r': rating}) AS n_distinct
FROM actor_films
GROUP BY actorid, filmid
HAVING count(*) > 1
