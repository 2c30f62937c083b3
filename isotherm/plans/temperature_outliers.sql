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
lines AS (
  SELECT file_rank, line_pos, any_value(station_id) AS station_id, any_value(date_raw) AS date_raw, any_value(temp) AS temp
  FROM real_readings GROUP BY file_rank, line_pos
),
centred AS (
  SELECT *, substr(date_raw, 5, 2) AS month, count(*) OVER grp AS n, quantile_cont(temp, 0.5) OVER grp AS usual
  FROM lines WINDOW grp AS (PARTITION BY station_id, substr(date_raw, 5, 2))
),
judged AS (
  SELECT *, quantile_cont(abs(temp - usual), 0.5) OVER (PARTITION BY station_id, month) AS spread FROM centred
)
SELECT file_rank, line_pos, station_id, date_raw, temp, usual, spread
FROM judged
WHERE n >= 10 AND spread > 0 AND abs(temp - usual) > 6 * spread * (1 + 1e-9)
