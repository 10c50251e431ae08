-- Hits and distinct identified users per host and clock hour of event time.
SELECT host, date_trunc('hour', event_time) AS window_start, count(*) AS hits,
       count(DISTINCT user_id) AS users
FROM web_events
WHERE host IS NOT NULL
GROUP BY host, date_trunc('hour', event_time)
