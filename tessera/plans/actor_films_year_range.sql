-- Earliest and latest film year, rows and distinct actors.
SELECT min(year) AS min_year, max(year) AS max_year, count(*) AS n_rows,
       count(DISTINCT actorid) AS n_actors
FROM actor_films
