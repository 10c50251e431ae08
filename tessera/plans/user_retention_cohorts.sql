-- Users of a first day who are active again a number of days later.
WITH active AS (
    SELECT DISTINCT user_id, CAST(event_time AS date) AS day
    FROM web_events
    WHERE user_id IS NOT NULL AND CAST(event_time AS date) <= DATE '2023-02-28'
), firsts AS (
    SELECT user_id, MIN(day) AS cohort_date FROM active GROUP BY 1
), sizes AS (
    SELECT cohort_date, COUNT(*) AS cohort_size FROM firsts GROUP BY 1
)
SELECT cohort_date, CAST(day - cohort_date AS int) AS days_since_first, cohort_size,
       COUNT(*) AS n_active, COUNT(*) / cohort_size AS retention
FROM active JOIN firsts USING (user_id) JOIN sizes USING (cohort_date)
GROUP BY cohort_date, day, cohort_size
