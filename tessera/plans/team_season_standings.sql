-- Games, wins, losses and longest winning streak per season and team.
WITH played AS (
    SELECT DISTINCT ON (game_id) * FROM games WHERE home_team_wins IS NOT NULL
), sides AS (
    SELECT season, game_date_est, game_id, home_team_id AS team_id, home_team_wins = 1 AS won FROM played
    UNION ALL
    SELECT season, game_date_est, game_id, visitor_team_id, home_team_wins <> 1 FROM played
), runs AS (
    SELECT *, SUM(CAST(NOT won AS int)) OVER (
        PARTITION BY season, team_id ORDER BY game_date_est, game_id ROWS UNBOUNDED PRECEDING) AS run
    FROM sides
), streaks AS (
    SELECT season, team_id, COUNT(*) AS n, COUNT(*) FILTER (won) AS wins FROM runs GROUP BY season, team_id, run
)
SELECT season, team_id, abbreviation, CAST(SUM(n) AS bigint) AS n_games, CAST(SUM(wins) AS bigint) AS n_wins,
       CAST(SUM(n) - SUM(wins) AS bigint) AS n_losses, SUM(wins) / SUM(n) AS win_share,
       MAX(wins) AS longest_win_streak
FROM streaks LEFT JOIN (SELECT DISTINCT ON (team_id) team_id, abbreviation FROM teams) USING (team_id)
GROUP BY ALL
