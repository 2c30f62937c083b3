-- Numbers follow the double literal grammar (decimal with optional exponent and
-- d/f suffix, NaN, Infinity); hexadecimal literals are left out here.
WITH last_reading AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY file_rank DESC, line_pos DESC) AS rn
    FROM readings) AS r
  WHERE rn = 1
),
chosen AS (SELECT * FROM last_reading),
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
),
grouped AS (
  SELECT u.state, substr(p.date_raw, 5, 2) AS month,
         sum(p.temp * p.obs_count) AS sum_total, sum(p.obs_count) AS sum_weight
  FROM usable AS u JOIN parsed AS p ON u.station_id = p.station_id
  WHERE p.temp IS NOT NULL AND p.obs_count IS NOT NULL
  GROUP BY u.state, month
)
SELECT state, month, CASE WHEN month IN ('01','02','03','04','05','06','07','08','09','10','11','12')
            THEN monthname(make_date(2000, CAST(month AS INTEGER), 1))
            ELSE error('month outside 01-12: ' || month) END AS month_name,
       sum_total / CASE WHEN sum_weight = 0 THEN 1 ELSE sum_weight END AS avg_temp
FROM grouped
