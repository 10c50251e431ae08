-- First and last event day, rows and distinct days of the page hits.
SELECT min(CAST(event_time AS DATE)) AS first_day, max(CAST(event_time AS DATE)) AS last_day,
       count(*) AS n_rows, count(DISTINCT CAST(event_time AS DATE)) AS n_days
FROM web_events
