WITH tokens AS (
  SELECT file_rank, file_name, strpos(line, 'STN') > 0 AS is_header,
         string_split_regex(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') AS tok
  FROM reading_lines
), counts AS (
  SELECT file_rank, min(file_name) AS file_name, count(*) AS n_lines,
         count(*) FILTER (WHERE is_header) AS n_header,
         count(*) FILTER (WHERE NOT is_header AND (len(tok) < 5 OR length(tok[3]) < 6)) AS n_malformed
  FROM tokens
  GROUP BY file_rank
)
SELECT c.file_rank, c.file_name, f.registered, c.n_lines, c.n_header, c.n_malformed,
       c.n_lines - c.n_header - c.n_malformed AS n_data
FROM counts AS c LEFT JOIN reading_files AS f ON c.file_rank = f.file_rank
