-- The player with the highest mean kills per match.
WITH md AS (SELECT DISTINCT * FROM match_details),
m AS (SELECT DISTINCT * FROM matches),
mmp AS (SELECT DISTINCT * FROM medals_matches_players), kills AS (
  SELECT player_gamertag, avg(CAST(player_total_kills AS DOUBLE)) AS avg_kills, count(*) AS n_matches
  FROM md WHERE match_id IN (SELECT match_id FROM m) AND player_total_kills IS NOT NULL
  GROUP BY player_gamertag
)
SELECT * FROM kills ORDER BY avg_kills DESC, player_gamertag LIMIT 1
