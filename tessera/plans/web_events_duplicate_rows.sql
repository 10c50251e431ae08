-- Rows, distinct rows, repeated distinct rows and the most copies of one row.
WITH copies AS (
  SELECT url, referrer, user_id, device_id, host, event_time, count(*) AS c
  FROM web_events GROUP BY ALL
)
SELECT CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_distinct,
       count(*) FILTER (WHERE c > 1) AS n_repeated, CAST(max(c) AS BIGINT) AS max_copies
FROM copies
