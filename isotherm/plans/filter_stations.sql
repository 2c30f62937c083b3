SELECT station_id, wban, station_name, country, state, lat, lon, elev_m
FROM stations
WHERE country = 'US' AND state IS NOT NULL AND state <> ''
