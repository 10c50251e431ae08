-- (game, team, player) keys on more than one box-score row.
WITH copies AS (SELECT *, count(*) AS c FROM game_details GROUP BY ALL)
SELECT game_id, team_id, player_id, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_distinct
FROM copies
GROUP BY game_id, team_id, player_id
HAVING sum(c) > 1
