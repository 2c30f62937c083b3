WITH seen AS (
  SELECT station_id, wban, date_raw, temp_raw, count_raw, rest_raw, file_rank, line_pos, max(date_raw) OVER (PARTITION BY station_id) AS max_date,
         row_number() OVER (PARTITION BY station_id ORDER BY file_rank DESC, line_pos DESC) AS place
  FROM readings
)
SELECT * EXCLUDE (place), date_raw < max_date AS stale FROM seen WHERE place = 1
