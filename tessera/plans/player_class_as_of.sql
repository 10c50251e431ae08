-- Each player's scoring class and activity in the 2010 snapshot.
WITH ps AS (SELECT DISTINCT * FROM player_seasons WHERE season <= 2010),
latest AS (
  SELECT player_name, max(season) AS last_season, arg_max(pts, season) AS pts
  FROM ps GROUP BY player_name
)
SELECT player_name,
       CASE WHEN pts > 20 THEN 'star' WHEN pts > 15 THEN 'good' WHEN pts > 10 THEN 'average'
            ELSE 'bad' END AS scoring_class,
       last_season = 2010 AS is_active
FROM latest
