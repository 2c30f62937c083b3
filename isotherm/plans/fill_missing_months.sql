-- Numbers follow the double literal grammar (decimal with optional exponent and
-- d/f suffix, NaN, Infinity); hexadecimal literals are left out here.
WITH parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(temp_raw, '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*')
              THEN CAST(regexp_replace(regexp_replace(temp_raw, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END AS temp,
         CASE WHEN regexp_full_match(count_raw, '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*')
              THEN CAST(regexp_replace(regexp_replace(count_raw, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END AS obs_count
  FROM readings
),
real_readings AS (
  SELECT * FROM parsed
  WHERE isfinite(temp) AND isfinite(obs_count) AND temp <> 9999.9 AND obs_count > 0
),
station_months AS (
  SELECT station_id, substr(date_raw, 1, 6) AS year_month, sum(temp * obs_count) / sum(obs_count) AS avg_temp
  FROM real_readings
  WHERE regexp_full_match(substr(date_raw, 1, 6), '[0-9]{4}(0[1-9]|1[0-2])')
  GROUP BY ALL
),
positions AS (
  SELECT DISTINCT station_id, lat, lon FROM stations WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
),
reported AS (SELECT * FROM station_months WHERE station_id IN (SELECT station_id FROM positions)),
missing AS (
  SELECT s.station_id, m.year_month
  FROM (SELECT DISTINCT station_id FROM positions) AS s, (SELECT DISTINCT year_month FROM reported) AS m
  EXCEPT SELECT station_id, year_month FROM reported
),
between_stations AS (
  SELECT a.station_id, b.station_id AS donor_id,
         min(2 * 6371.0 * asin(sqrt(least(1.0,
           pow(sin(radians(a.lat - b.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2))))) AS distance_km
  FROM positions AS a, positions AS b
  GROUP BY ALL
),
ranked AS (
  SELECT m.station_id, m.year_month, d.donor_id, d.distance_km, r.avg_temp,
         row_number() OVER (PARTITION BY m.station_id, m.year_month ORDER BY d.distance_km, d.donor_id) AS place
  FROM missing AS m
  JOIN between_stations AS d ON d.station_id = m.station_id
  JOIN reported AS r ON r.station_id = d.donor_id AND r.year_month = m.year_month
)
SELECT station_id, year_month, donor_id, distance_km, avg_temp FROM ranked WHERE place = 1
