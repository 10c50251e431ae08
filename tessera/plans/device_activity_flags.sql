-- 32-day activity bitmap and flags per user, device and browser as of 2023-02-28.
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
)
SELECT user_id, device_id, browser_type,
       CAST(coalesce(sum(CASE WHEN age BETWEEN 0 AND 31 THEN CAST(1 AS BIGINT) << (31 - age) END), 0) AS BIGINT) AS datelist_int,
       lpad(bin(CAST(coalesce(sum(CASE WHEN age BETWEEN 0 AND 31 THEN CAST(1 AS BIGINT) << (31 - age) END), 0) AS BIGINT)), 32, '0') AS bitmap,
       coalesce(bool_or(age = 0), false) AS is_daily_active,
       coalesce(bool_or(age BETWEEN 0 AND 6), false) AS is_weekly_active,
       coalesce(bool_or(age BETWEEN 0 AND 31), false) AS is_monthly_active
FROM days
GROUP BY user_id, device_id, browser_type
