-- 32-day activity bitmap and flags per user as of 2023-02-28.
WITH days AS (
  SELECT DISTINCT CAST(user_id AS VARCHAR) AS user_id, DATE '2023-02-28' - CAST(event_time AS DATE) AS age
  FROM web_events
  WHERE user_id IS NOT NULL AND CAST(event_time AS DATE) <= DATE '2023-02-28'
)
SELECT user_id,
       CAST(coalesce(sum(CASE WHEN age BETWEEN 0 AND 31 THEN CAST(1 AS BIGINT) << (31 - age) END), 0) AS BIGINT) AS datelist_int,
       lpad(bin(CAST(coalesce(sum(CASE WHEN age BETWEEN 0 AND 31 THEN CAST(1 AS BIGINT) << (31 - age) END), 0) AS BIGINT)), 32, '0') AS bitmap,
       coalesce(bool_or(age = 0), false) AS is_daily_active,
       coalesce(bool_or(age BETWEEN 0 AND 6), false) AS is_weekly_active,
       coalesce(bool_or(age BETWEEN 0 AND 31), false) AS is_monthly_active
FROM days
GROUP BY user_id
