-- The playlist with the most played matches.
WITH md AS (SELECT DISTINCT * FROM match_details),
m AS (SELECT DISTINCT * FROM matches),
mmp AS (SELECT DISTINCT * FROM medals_matches_players), played AS (SELECT * FROM m WHERE match_id IN (SELECT match_id FROM md))
SELECT playlist_id, count(DISTINCT match_id) AS n_matches
FROM played GROUP BY playlist_id ORDER BY n_matches DESC, playlist_id LIMIT 1
