WITH last_reading AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY file_rank DESC, line_pos DESC) AS rn
    FROM readings) AS r
  WHERE rn = 1
),
usable AS (
  SELECT station_id, state FROM stations
  WHERE country = 'US' AND state IS NOT NULL AND state <> ''
)
SELECT r.station_id, u.state, r.date_raw, r.temp_raw, r.count_raw, r.file_rank, r.line_pos
FROM usable AS u JOIN last_reading AS r ON u.station_id = r.station_id
