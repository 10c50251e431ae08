-- Per identified user: first and last hit, hits, active days and devices.
SELECT CAST(user_id AS VARCHAR) AS user_id, min(event_time) AS first_seen, max(event_time) AS last_seen,
       count(*) AS n_events, count(DISTINCT CAST(event_time AS DATE)) AS n_active_days,
       count(DISTINCT device_id) AS n_devices
FROM web_events
WHERE user_id IS NOT NULL
GROUP BY user_id
