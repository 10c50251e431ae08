-- The 20 most requested urls with their hit counts.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, url) AS INTEGER) AS rank, url,
       count(*) AS est_hits
FROM web_events
GROUP BY url
ORDER BY rank
LIMIT 20
