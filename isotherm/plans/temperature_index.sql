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
normals AS (
  SELECT station_id, substr(year_month, 5, 2) AS month, avg(avg_temp) AS usual
  FROM station_months GROUP BY ALL HAVING count(*) >= 2
),
cells AS (
  SELECT DISTINCT station_id, least(floor(lat / 5) * 5, 85) AS south, CASE WHEN lon = 180 THEN -180 ELSE floor(lon / 5) * 5 END AS west
  FROM positions
),
per_cell AS (
  SELECT m.year_month, c.south, c.west, avg(m.avg_temp - n.usual) AS anomaly
  FROM station_months AS m
  JOIN normals AS n ON n.station_id = m.station_id AND n.month = substr(m.year_month, 5, 2)
  JOIN cells AS c ON c.station_id = m.station_id
  GROUP BY ALL
)
SELECT year_month, sum(anomaly * cos(radians(south + 2.5))) / sum(cos(radians(south + 2.5))) AS anomaly, count(*) AS n_cells
FROM per_cell GROUP BY year_month
