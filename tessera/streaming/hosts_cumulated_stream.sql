-- Each host's distinct active days, newest first, and its last active day.
SELECT host, list_sort(list(DISTINCT CAST(event_time AS DATE)), 'DESC') AS host_activity_datelist,
       max(CAST(event_time AS DATE)) AS last_date
FROM web_events
WHERE host IS NOT NULL
GROUP BY host
