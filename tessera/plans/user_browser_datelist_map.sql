-- Per user: browser type -> active days across devices, newest first.
WITH reg AS (
  SELECT DISTINCT device_id, browser_type FROM devices WHERE browser_type IS NOT NULL
), active AS (
  SELECT DISTINCT user_id, device_id, CAST(event_time AS DATE) AS d
  FROM web_events
  WHERE user_id IS NOT NULL AND device_id IS NOT NULL AND CAST(event_time AS DATE) <= DATE '2023-02-28'
), pairs AS (
  SELECT CAST(a.user_id AS VARCHAR) AS user_id, CAST(a.device_id AS VARCHAR) AS device_id,
         r.browser_type, a.d
  FROM active a JOIN reg r ON a.device_id = r.device_id
), per AS (
  SELECT user_id, browser_type, list_sort(list(DISTINCT d), 'DESC') AS dates
  FROM pairs GROUP BY user_id, browser_type
)
SELECT user_id, map_from_entries(list({'key': browser_type, 'value': dates} ORDER BY browser_type)) AS browser_dates,
       DATE '2023-02-28' AS date
FROM per
GROUP BY user_id
