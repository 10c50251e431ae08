-- Users, sign-ups and hours to the first sign-up by the site that first referred them.
WITH hits AS (
    SELECT user_id, event_time, split_part(split_part(url, '?', 1), '#', 1) = '/signup' AS signup,
           CASE WHEN contains(referrer, '://')
                THEN lower(regexp_extract(substr(referrer, strpos(referrer, '://') + 3), '^[^/?#]*'))
                ELSE 'direct' END AS source
    FROM web_events WHERE user_id IS NOT NULL
), firsts AS (
    SELECT DISTINCT ON (user_id) user_id, event_time AS first_time, source
    FROM hits ORDER BY user_id, event_time, source
), signups AS (
    SELECT user_id, MIN(event_time) AS signup_time FROM hits WHERE signup GROUP BY user_id
)
SELECT source, COUNT(*) AS n_users, COUNT(signup_time) AS n_signups, COUNT(signup_time) / COUNT(*) AS signup_share,
       AVG(date_diff('microsecond', first_time, signup_time) / 3.6e9) AS mean_hours
FROM firsts LEFT JOIN signups USING (user_id) GROUP BY source
