SELECT station_id, count(*) AS n_catalog_rows
FROM stations
WHERE country = 'US' AND state IS NOT NULL AND state <> ''
  AND station_id NOT IN (SELECT station_id FROM readings)
GROUP BY station_id
