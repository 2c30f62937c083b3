-- Numbers follow the double literal grammar (decimal with optional exponent and
-- d/f suffix, NaN, Infinity); hexadecimal literals are left out here.
WITH chosen AS (SELECT * FROM readings),
parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(temp_raw, '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*')
              THEN CAST(regexp_replace(regexp_replace(temp_raw, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END AS temp,
         CASE WHEN regexp_full_match(count_raw, '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*')
              THEN CAST(regexp_replace(regexp_replace(count_raw, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END AS obs_count
  FROM chosen
),
usable AS (
  SELECT station_id, state FROM stations
  WHERE country = 'US' AND state IS NOT NULL AND state <> ''
)
SELECT u.state, count(*) AS n_rows,
       sum(p.temp * p.obs_count) / CASE WHEN sum(p.obs_count) = 0 THEN 1 ELSE sum(p.obs_count) END AS avg_temp
FROM usable AS u JOIN parsed AS p ON u.station_id = p.station_id
WHERE p.temp IS NOT NULL AND p.obs_count IS NOT NULL
GROUP BY u.state
