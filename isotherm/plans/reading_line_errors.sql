WITH tokens AS (
  SELECT file_rank, file_name, line_no, line,
         string_split_regex(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') AS tok
  FROM reading_lines
  WHERE strpos(line, 'STN') = 0
), checked AS (
  SELECT *, CASE WHEN len(tok) < 5 THEN 'short' WHEN length(tok[3]) < 6 THEN 'short_date' END AS reason
  FROM tokens
)
SELECT file_rank, file_name, line_no, line, reason FROM checked WHERE reason IS NOT NULL
