-- Numbers follow the double literal grammar (decimal with optional exponent and
-- d/f suffix, NaN, Infinity); hexadecimal literals are left out here.
WITH scanned AS (
  SELECT l.file_rank, l.line_no,
         string_split_regex(regexp_replace(l.line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') AS tok
  FROM reading_lines AS l JOIN reading_files AS f ON l.file_rank = f.file_rank
  WHERE f.registered AND strpos(l.line, 'STN') = 0
), file_readings AS (
  SELECT CASE WHEN len(tok) < 5 OR length(tok[3]) < 6 THEN error('malformed readings line') ELSE tok[1] END AS station_id,
         tok[2] AS wban, tok[3] AS date_raw, tok[4] AS temp_raw, tok[5] AS count_raw,
         file_rank, line_no
  FROM scanned
),
catalog AS (
  SELECT line_no, split_part(line, chr(9), 1) AS key FROM station_lines
), catalog_fields AS (
  SELECT line_no, key, string_split(regexp_replace(key, ',+$', ''), ',') AS fld FROM catalog
), file_stations AS (
  SELECT line_no, replace(fld[1], '"', '') AS station_id, replace(fld[2], '"', '') AS wban,
         replace(fld[4], '"', '') AS country, replace(fld[5], '"', '') AS state
  FROM catalog_fields
  WHERE strpos(key, 'USAF') = 0 AND len(fld) >= 5
),
chosen AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY file_rank DESC, line_no DESC) AS rn
    FROM file_readings) AS r
  WHERE rn = 1
),
parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(temp_raw, '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*')
              THEN CAST(regexp_replace(regexp_replace(temp_raw, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END AS temp,
         CASE WHEN regexp_full_match(count_raw, '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*')
              THEN CAST(regexp_replace(regexp_replace(count_raw, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END AS obs_count
  FROM chosen
),
usable AS (
  SELECT station_id, state FROM file_stations WHERE country = 'US' AND state <> ''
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
