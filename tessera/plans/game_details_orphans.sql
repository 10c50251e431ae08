-- Box-score games missing from the games table.
SELECT game_id, count(*) AS n_rows, count(DISTINCT player_id) AS n_players
FROM game_details
WHERE game_id NOT IN (SELECT game_id FROM games)
GROUP BY game_id
