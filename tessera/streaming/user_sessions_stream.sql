-- Sessions of each user's hits: a gap above 30 minutes starts a new session.
WITH gaps AS (
  SELECT user_id, event_time, host,
         CASE WHEN lag(event_time) OVER w IS NULL
                OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
  FROM web_events
  WHERE user_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY event_time)
), numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY event_time
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM gaps
)
SELECT CAST(user_id AS VARCHAR) AS user_id, min(event_time) AS session_start,
       max(event_time) AS session_end, count(*) AS n_events, count(DISTINCT host) AS n_hosts
FROM numbered
GROUP BY user_id, sid
