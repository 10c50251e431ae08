-- users_cumulated as of 2023-02-28: every active day per user, newest first.
SELECT CAST(user_id AS VARCHAR) AS user_id,
       list_sort(list(DISTINCT CAST(event_time AS DATE)), 'DESC') AS dates_active,
       DATE '2023-02-28' AS date
FROM web_events
WHERE user_id IS NOT NULL AND CAST(event_time AS DATE) <= DATE '2023-02-28'
GROUP BY user_id
