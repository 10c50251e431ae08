-- The distinct season rows of every player through 2022.
SELECT DISTINCT player_name, season, gp, pts, reb, ast FROM player_seasons WHERE season <= 2022
