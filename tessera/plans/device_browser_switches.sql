-- Active days of a user whose browsers differ from those of the active day before.
WITH days AS (
    SELECT user_id, CAST(event_time AS date) AS day, list_sort(list(DISTINCT browser_type)) AS browsers
    FROM web_events JOIN devices USING (device_id)
    WHERE user_id IS NOT NULL AND browser_type IS NOT NULL
    GROUP BY user_id, CAST(event_time AS date)
), compared AS (
    SELECT *, LAG(day) OVER w AS previous_date, LAG(browsers) OVER w AS browsers_before
    FROM days WINDOW w AS (PARTITION BY user_id ORDER BY day)
)
SELECT CAST(CAST(user_id AS decimal(38, 0)) AS varchar) AS user_id, day AS switch_date, previous_date,
       browsers_before, browsers AS browsers_after
FROM compared WHERE browsers <> browsers_before
