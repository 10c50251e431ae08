-- Repeated or NULL-part key values of every raw input with a declared key.
WITH g AS (
  SELECT 'actor_films' AS table_name, coalesce(CAST(actorid AS VARCHAR), '') || '|' || coalesce(CAST(filmid AS VARCHAR), '') AS key_value, count(*) AS n_rows,
         bool_or(actorid IS NULL OR filmid IS NULL) AS has_null
  FROM actor_films GROUP BY actorid, filmid
  UNION ALL
  SELECT 'player_seasons' AS table_name, coalesce(CAST(player_name AS VARCHAR), '') || '|' || coalesce(CAST(season AS VARCHAR), '') AS key_value, count(*) AS n_rows,
         bool_or(player_name IS NULL OR season IS NULL) AS has_null
  FROM player_seasons GROUP BY player_name, season
  UNION ALL
  SELECT 'games' AS table_name, coalesce(CAST(game_id AS VARCHAR), '') AS key_value, count(*) AS n_rows,
         bool_or(game_id IS NULL) AS has_null
  FROM games GROUP BY game_id
  UNION ALL
  SELECT 'game_details' AS table_name, coalesce(CAST(game_id AS VARCHAR), '') || '|' || coalesce(CAST(team_id AS VARCHAR), '') || '|' || coalesce(CAST(player_id AS VARCHAR), '') AS key_value, count(*) AS n_rows,
         bool_or(game_id IS NULL OR team_id IS NULL OR player_id IS NULL) AS has_null
  FROM game_details GROUP BY game_id, team_id, player_id
  UNION ALL
  SELECT 'devices' AS table_name, coalesce(CAST(device_id AS VARCHAR), '') AS key_value, count(*) AS n_rows,
         bool_or(device_id IS NULL) AS has_null
  FROM devices GROUP BY device_id
  UNION ALL
  SELECT 'matches' AS table_name, coalesce(CAST(match_id AS VARCHAR), '') AS key_value, count(*) AS n_rows,
         bool_or(match_id IS NULL) AS has_null
  FROM matches GROUP BY match_id
  UNION ALL
  SELECT 'match_details' AS table_name, coalesce(CAST(match_id AS VARCHAR), '') || '|' || coalesce(CAST(player_gamertag AS VARCHAR), '') AS key_value, count(*) AS n_rows,
         bool_or(match_id IS NULL OR player_gamertag IS NULL) AS has_null
  FROM match_details GROUP BY match_id, player_gamertag
  UNION ALL
  SELECT 'medals_matches_players' AS table_name, coalesce(CAST(match_id AS VARCHAR), '') || '|' || coalesce(CAST(player_gamertag AS VARCHAR), '') || '|' || coalesce(CAST(medal_id AS VARCHAR), '') AS key_value, count(*) AS n_rows,
         bool_or(match_id IS NULL OR player_gamertag IS NULL OR medal_id IS NULL) AS has_null
  FROM medals_matches_players GROUP BY match_id, player_gamertag, medal_id
)
SELECT table_name, key_value, 'duplicate' AS violation, n_rows FROM g WHERE n_rows > 1
UNION ALL
SELECT table_name, key_value, 'null_key' AS violation, n_rows FROM g WHERE has_null
