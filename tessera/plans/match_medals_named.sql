-- Medal awards with medal name, map id and map name.
WITH md AS (SELECT DISTINCT * FROM match_details),
m AS (SELECT DISTINCT * FROM matches),
mmp AS (SELECT DISTINCT * FROM medals_matches_players), named AS (
  SELECT mmp.match_id, mmp.player_gamertag, mmp.medal_id, me.name AS medal_name, m.map_id,
         mp.name AS map_name, mmp."count" AS medal_count
  FROM mmp JOIN medals me ON me.medal_id = mmp.medal_id
  JOIN m ON m.match_id = mmp.match_id
  LEFT JOIN maps mp ON mp.map_id = m.map_id
)
SELECT * FROM named
