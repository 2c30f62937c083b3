WITH usable AS (
  SELECT station_id, state FROM stations
  WHERE country = 'US' AND state IS NOT NULL AND state <> ''
)
SELECT r.station_id, count(*) AS n_rows,
       r.station_id IN (SELECT station_id FROM stations) AS in_catalog
FROM readings AS r
WHERE r.station_id NOT IN (SELECT station_id FROM usable)
GROUP BY r.station_id
