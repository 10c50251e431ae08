-- Active device keys as of 2023-02-28 by operating system and device type.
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
), days AS (
  SELECT DISTINCT user_id, device_id, browser_type, DATE '2023-02-28' - d AS age FROM pairs
), keyflags AS (
  SELECT user_id, device_id, browser_type,
         coalesce(bool_or(age = 0), false) AS daily,
         coalesce(bool_or(age BETWEEN 0 AND 6), false) AS weekly,
         coalesce(bool_or(age BETWEEN 0 AND 31), false) AS monthly
  FROM days GROUP BY user_id, device_id, browser_type
), regs AS (
  SELECT DISTINCT CAST(device_id AS VARCHAR) AS device_id, browser_type, os_type, device_type
  FROM devices
)
SELECT r.os_type, r.device_type, count(*) AS n_keys,
       count(*) FILTER (WHERE daily) AS n_daily,
       count(*) FILTER (WHERE weekly) AS n_weekly,
       count(*) FILTER (WHERE monthly) AS n_monthly
FROM keyflags k JOIN regs r ON k.device_id = r.device_id AND k.browser_type = r.browser_type
GROUP BY r.os_type, r.device_type
