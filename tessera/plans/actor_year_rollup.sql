-- Per actor and credit year: films by filmid, mean rating and quality class.
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY actorid, filmid
      ORDER BY votes DESC NULLS LAST, rating DESC NULLS LAST, film DESC NULLS LAST,
               actor DESC NULLS LAST) AS rn
    FROM actor_films) WHERE rn = 1
)
SELECT actorid, year,
       list({'film': film, 'votes': votes, 'rating': rating, 'filmid': filmid} ORDER BY filmid) AS films,
       avg(CAST(rating AS DOUBLE)) AS avg_rating,
       CASE WHEN avg(CAST(rating AS DOUBLE)) > 8 THEN 'star' WHEN avg(CAST(rating AS DOUBLE)) > 7 THEN 'good' WHEN avg(CAST(rating AS DOUBLE)) > 6 THEN 'average' ELSE 'bad' END AS quality_class
FROM kept
GROUP BY actorid, year
