-- Played matches per playlist and map, with mean distinct players per match.
WITH md AS (SELECT DISTINCT * FROM match_details),
m AS (SELECT DISTINCT * FROM matches),
mmp AS (SELECT DISTINCT * FROM medals_matches_players), players AS (
  SELECT match_id, count(DISTINCT player_gamertag) AS n FROM md GROUP BY match_id
)
SELECT m.playlist_id, m.map_id, any_value(mp.name) AS map_name, count(*) AS n_matches,
       avg(CAST(p.n AS DOUBLE)) AS avg_players
FROM m JOIN players p ON p.match_id = m.match_id
LEFT JOIN maps mp ON mp.map_id = m.map_id
GROUP BY m.playlist_id, m.map_id
