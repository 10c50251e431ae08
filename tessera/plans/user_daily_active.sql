-- Distinct (user, day) pairs of identified hits.
SELECT DISTINCT CAST(user_id AS VARCHAR) AS user_id, CAST(event_time AS DATE) AS event_date
FROM web_events
WHERE user_id IS NOT NULL
