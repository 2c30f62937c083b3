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
)
SELECT station_id, wban, date_raw, temp_raw, count_raw, file_rank, line_no FROM file_readings
