-- Consecutive version pairs by old and new quality class.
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
), islands AS (
  SELECT *, current_year - row_number() OVER (
              PARTITION BY actorid, quality_class, is_active ORDER BY current_year) AS grp
  FROM snaps
), versions AS (
  SELECT actorid, arg_max(actorname, current_year) AS actorname, quality_class, is_active,
         CAST(min(current_year) AS INTEGER) AS start_date,
         CAST(max(current_year) AS INTEGER) AS end_date, 2021 AS current_year
  FROM islands
  GROUP BY actorid, quality_class, is_active, grp
), pairs AS (
  SELECT actorid, lag(quality_class) OVER w AS from_class, quality_class AS to_class,
         lag(start_date) OVER w AS prev_start
  FROM versions WINDOW w AS (PARTITION BY actorid ORDER BY start_date)
)
SELECT from_class, to_class, count(*) AS n_transitions, count(DISTINCT actorid) AS n_actors
FROM pairs
WHERE prev_start IS NOT NULL
GROUP BY from_class, to_class
