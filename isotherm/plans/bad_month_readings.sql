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
usable_ids AS (
  SELECT DISTINCT station_id FROM stations
  WHERE country = 'US' AND state IS NOT NULL AND state <> ''
),
last_pos AS (
  SELECT station_id, max(file_rank) AS file_rank FROM readings GROUP BY station_id
),
last_line AS (
  SELECT r.station_id, r.file_rank, max(r.line_pos) AS line_pos
  FROM readings AS r JOIN last_pos AS p ON r.station_id = p.station_id AND r.file_rank = p.file_rank
  GROUP BY r.station_id, r.file_rank
),
flagged AS (
  SELECT p.file_rank, p.line_pos, p.station_id, p.date_raw, substr(p.date_raw, 5, 2) AS month,
         (p.station_id IN (SELECT station_id FROM usable_ids) AND p.temp IS NOT NULL AND p.obs_count IS NOT NULL) AS usable,
         EXISTS (SELECT 1 FROM last_line AS l
                 WHERE l.station_id = p.station_id AND l.file_rank = p.file_rank AND l.line_pos = p.line_pos) AS is_last
  FROM parsed AS p
  WHERE p.date_raw IS NULL
     OR substr(p.date_raw, 5, 2) NOT IN ('01','02','03','04','05','06','07','08','09','10','11','12')
)
SELECT file_rank, line_pos, station_id, date_raw, month, usable AS fatal_all, usable AND is_last AS fatal_last
FROM flagged
