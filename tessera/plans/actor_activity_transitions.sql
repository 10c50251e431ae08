-- Growth accounting of actors per year.
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY actorid, filmid
      ORDER BY votes DESC NULLS LAST, rating DESC NULLS LAST, film DESC NULLS LAST,
               actor DESC NULLS LAST) AS rn
    FROM actor_films) WHERE rn = 1
), yr AS (
  SELECT actorid, year, avg(CAST(rating AS DOUBLE)) AS avg_rating, max(actor) AS actorname
  FROM kept GROUP BY actorid, year
), span AS (
  SELECT actorid, CAST(unnest(range(min(year), 2022)) AS INTEGER) AS y FROM kept GROUP BY actorid
), latest AS (
  SELECT s.actorid, s.y, max(yr.year) AS ly
  FROM span s JOIN yr ON yr.actorid = s.actorid AND yr.year <= s.y
  GROUP BY s.actorid, s.y
), snaps AS (
  SELECT l.actorid, yr.actorname, CASE WHEN yr.avg_rating > 8 THEN 'star' WHEN yr.avg_rating > 7 THEN 'good' WHEN yr.avg_rating > 6 THEN 'average' ELSE 'bad' END AS quality_class,
         l.ly = l.y AS is_active, l.y AS current_year
  FROM latest l JOIN yr ON yr.actorid = l.actorid AND yr.year = l.ly
), labelled AS (
  SELECT current_year,
         CASE WHEN lag(is_active) OVER w IS NULL THEN 'new'
              WHEN is_active AND lag(is_active) OVER w THEN 'continuing'
              WHEN is_active THEN 'returning'
              WHEN lag(is_active) OVER w THEN 'stopped'
              ELSE 'dormant' END AS state
  FROM snaps WINDOW w AS (PARTITION BY actorid ORDER BY current_year)
)
SELECT current_year,
       count(*) FILTER (WHERE state = 'new') AS n_new,
       count(*) FILTER (WHERE state = 'continuing') AS n_continuing,
       count(*) FILTER (WHERE state = 'returning') AS n_returning,
       count(*) FILTER (WHERE state = 'stopped') AS n_stopped,
       count(*) FILTER (WHERE state = 'dormant') AS n_dormant,
       count(*) AS n_total
FROM labelled
GROUP BY current_year
