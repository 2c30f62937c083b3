SELECT station_id, count(*) AS n_rows, count(DISTINCT state) AS n_states, count(DISTINCT wban) AS n_wban
FROM stations
WHERE country = 'US' AND state IS NOT NULL AND state <> ''
GROUP BY station_id
HAVING count(*) >= 2
