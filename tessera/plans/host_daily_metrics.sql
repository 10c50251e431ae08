-- Hits and exact distinct visitors per host and day, identified hits only.
SELECT host, CAST(event_time AS DATE) AS event_date, count(*) AS hits, count(DISTINCT user_id) AS unique_visitors
FROM web_events
WHERE host IS NOT NULL AND user_id IS NOT NULL
GROUP BY host, CAST(event_time AS DATE)
