-- Per playlist, the three players with the highest mean kills.
WITH md AS (SELECT DISTINCT * FROM match_details),
m AS (SELECT DISTINCT * FROM matches),
mmp AS (SELECT DISTINCT * FROM medals_matches_players), per AS (
  SELECT m.playlist_id, md.player_gamertag, avg(CAST(md.player_total_kills AS DOUBLE)) AS avg_kills,
         count(*) AS n_matches
  FROM md JOIN m ON m.match_id = md.match_id
  WHERE md.player_total_kills IS NOT NULL
  GROUP BY m.playlist_id, md.player_gamertag
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY playlist_id ORDER BY avg_kills DESC, player_gamertag) AS INTEGER) AS rank_in_playlist
  FROM per
)
SELECT playlist_id, rank_in_playlist, player_gamertag, avg_kills, n_matches
FROM ranked WHERE rank_in_playlist <= 3
