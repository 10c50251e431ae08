-- The map with the most played matches.
WITH md AS (SELECT DISTINCT * FROM match_details),
m AS (SELECT DISTINCT * FROM matches),
mmp AS (SELECT DISTINCT * FROM medals_matches_players), played AS (SELECT * FROM m WHERE match_id IN (SELECT match_id FROM md))
SELECT p.map_id, mp.name AS map_name, count(DISTINCT p.match_id) AS n_matches
FROM played p JOIN maps mp ON mp.map_id = p.map_id
GROUP BY p.map_id, mp.name ORDER BY n_matches DESC, p.map_id LIMIT 1
