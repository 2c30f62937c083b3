WITH last_reading AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY file_rank DESC, line_pos DESC) AS rn
    FROM readings) AS r
  WHERE rn = 1
)
SELECT station_id, wban, date_raw, temp_raw, count_raw, rest_raw, file_rank, line_pos
FROM last_reading
