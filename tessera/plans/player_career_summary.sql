-- One career line per player as of 2022.
WITH ps AS (SELECT DISTINCT * FROM player_seasons WHERE season <= 2022), best AS (
  SELECT player_name, season AS best_season, pts AS best_pts,
         row_number() OVER (PARTITION BY player_name ORDER BY pts DESC, season) AS rn
  FROM ps
)
SELECT p.player_name, CAST(count(*) AS INTEGER) AS n_seasons, min(season) AS first_season,
       max(season) AS last_season, CAST(sum(gp) AS BIGINT) AS total_gp,
       any_value(b.best_pts) AS best_pts, any_value(b.best_season) AS best_season,
       CASE WHEN arg_max(p.pts, p.season) > 20 THEN 'star' WHEN arg_max(p.pts, p.season) > 15 THEN 'good' WHEN arg_max(p.pts, p.season) > 10 THEN 'average' ELSE 'bad' END AS scoring_class,
       CAST(2022 - max(season) AS INTEGER) AS years_since_last_season
FROM ps p JOIN best b ON b.player_name = p.player_name AND b.rn = 1
GROUP BY p.player_name
