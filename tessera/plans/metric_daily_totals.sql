-- Hits of identified users per day; every day of a month with hits has a row.
WITH hits AS (
    SELECT CAST(event_time AS date) AS day, COUNT(*) AS n
    FROM web_events
    WHERE user_id IS NOT NULL AND CAST(event_time AS date) <= DATE '2023-02-28'
    GROUP BY 1
), days AS (
    SELECT DISTINCT UNNEST(generate_series(
        date_trunc('month', day),
        LEAST(last_day(day), DATE '2023-02-28')::timestamp,
        INTERVAL 1 DAY))::date AS day
    FROM hits
)
SELECT 'site_hits' AS metric_name, day, CAST(COALESCE(n, 0) AS double) AS value
FROM days LEFT JOIN hits USING (day)
