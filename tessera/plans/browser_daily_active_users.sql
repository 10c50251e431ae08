-- Distinct users and hits per browser type and day.
WITH reg AS (
  SELECT DISTINCT device_id, browser_type FROM devices WHERE browser_type IS NOT NULL
)
SELECT r.browser_type, CAST(event_time AS DATE) AS event_date,
       count(DISTINCT e.user_id) AS users, count(*) AS hits
FROM web_events e JOIN reg r ON e.device_id = r.device_id
WHERE e.user_id IS NOT NULL
GROUP BY r.browser_type, CAST(event_time AS DATE)
