-- One row per player per known match with medal totals.
WITH md AS (SELECT DISTINCT * FROM match_details),
m AS (SELECT DISTINCT * FROM matches),
mmp AS (SELECT DISTINCT * FROM medals_matches_players), medal AS (
  SELECT match_id, player_gamertag, count(DISTINCT medal_id) AS n_medal_types, sum("count") AS total_medals
  FROM mmp GROUP BY match_id, player_gamertag
)
SELECT md.match_id, md.player_gamertag, m.playlist_id, m.map_id,
       md.player_total_kills AS kills, md.player_total_deaths AS deaths,
       coalesce(medal.n_medal_types, 0) AS n_medal_types,
       CAST(coalesce(medal.total_medals, 0) AS BIGINT) AS total_medals
FROM md JOIN m ON m.match_id = md.match_id
LEFT JOIN medal ON medal.match_id = md.match_id AND medal.player_gamertag = md.player_gamertag
