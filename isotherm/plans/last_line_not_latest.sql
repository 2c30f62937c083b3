WITH last_reading AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY file_rank DESC, line_pos DESC) AS rn
    FROM readings) AS r
  WHERE rn = 1
),
latest AS (SELECT station_id, max(date_raw) AS max_date FROM readings GROUP BY station_id)
SELECT l.station_id, l.date_raw AS last_date, m.max_date, l.file_rank, l.line_pos
FROM last_reading AS l JOIN latest AS m ON l.station_id = m.station_id
WHERE l.date_raw < m.max_date
