-- Per host: all hits, identified hits and the anonymous share.
SELECT host, count(*) AS all_hits, count(user_id) AS known_hits,
       (count(*) - count(user_id)) / count(*) AS anonymous_share
FROM web_events
WHERE host IS NOT NULL
GROUP BY host
