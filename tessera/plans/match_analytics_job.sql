-- The four match questions as (question, answer, value) rows.
WITH md AS (SELECT DISTINCT * FROM match_details),
m AS (SELECT DISTINCT * FROM matches),
mmp AS (SELECT DISTINCT * FROM medals_matches_players), named AS (
  SELECT mmp.match_id, mmp.player_gamertag, mmp.medal_id, me.name AS medal_name, m.map_id,
         mp.name AS map_name, mmp."count" AS medal_count
  FROM mmp JOIN medals me ON me.medal_id = mmp.medal_id
  JOIN m ON m.match_id = mmp.match_id
  LEFT JOIN maps mp ON mp.map_id = m.map_id
), kills AS (
  SELECT player_gamertag, avg(CAST(player_total_kills AS DOUBLE)) AS avg_kills, count(*) AS n_matches
  FROM md WHERE match_id IN (SELECT match_id FROM m) AND player_total_kills IS NOT NULL
  GROUP BY player_gamertag
), played AS (
  SELECT * FROM m WHERE match_id IN (SELECT match_id FROM md)
), answers AS (
  (SELECT 'most_kills_per_game' AS question, player_gamertag AS answer, avg_kills AS value
   FROM kills ORDER BY value DESC, answer LIMIT 1)
  UNION ALL
  (SELECT 'most_played_playlist', playlist_id, CAST(count(DISTINCT match_id) AS DOUBLE) AS value
   FROM played GROUP BY playlist_id ORDER BY value DESC, playlist_id LIMIT 1)
  UNION ALL
  (SELECT 'most_played_map', mp.name, CAST(count(DISTINCT p.match_id) AS DOUBLE) AS value
   FROM played p JOIN maps mp ON mp.map_id = p.map_id
   GROUP BY mp.name ORDER BY value DESC, mp.name LIMIT 1)
  UNION ALL
  (SELECT 'most_killing_spree_map', map_name, CAST(sum(medal_count) AS DOUBLE) AS value
   FROM named WHERE medal_name = 'Killing Spree' AND map_name IS NOT NULL
   GROUP BY map_name ORDER BY value DESC, map_name LIMIT 1)
)
SELECT * FROM answers
