-- Players rated star as of 2022: latest over first season points.
WITH ps AS (SELECT DISTINCT * FROM player_seasons WHERE season <= 2022), ends AS (
  SELECT player_name, arg_min(pts, season) AS first_pts, arg_max(pts, season) AS last_pts,
         CASE WHEN arg_max(pts, season) > 20 THEN 'star' WHEN arg_max(pts, season) > 15 THEN 'good' WHEN arg_max(pts, season) > 10 THEN 'average' ELSE 'bad' END AS scoring_class
  FROM ps GROUP BY player_name
)
SELECT player_name, first_pts, last_pts,
       CAST(last_pts AS DOUBLE) / CASE WHEN first_pts = 0 THEN 1.0 ELSE CAST(first_pts AS DOUBLE) END AS growth_ratio
FROM ends
WHERE scoring_class = 'star'
