-- hosts_cumulated as of 2023-02-28: every day a host saw any hit.
SELECT host, list_sort(list(DISTINCT CAST(event_time AS DATE)), 'DESC') AS host_activity_datelist,
       DATE '2023-02-28' AS date
FROM web_events
WHERE host IS NOT NULL AND CAST(event_time AS DATE) <= DATE '2023-02-28'
GROUP BY host
