-- Devices registered more than once and the variants they carry.
SELECT CAST(device_id AS VARCHAR) AS device_id, count(*) AS n_rows,
       count(DISTINCT {'b': browser_type, 'v': browser_version_major, 'o': os_type, 'd': device_type}) AS n_variants,
       list_sort(coalesce(list(DISTINCT browser_type) FILTER (WHERE browser_type IS NOT NULL), [])) AS browser_types
FROM devices
GROUP BY device_id
HAVING count(*) > 1
