WITH catalog AS (
  SELECT line_no, line, split_part(line, chr(9), 1) AS key FROM station_lines
), checked AS (
  SELECT line_no, line,
         CASE WHEN strpos(key, 'USAF') > 0 THEN 'header'
              WHEN len(string_split(regexp_replace(key, ',+$', ''), ',')) < 5 THEN 'short' END AS reason
  FROM catalog
)
SELECT line_no, line, reason FROM checked WHERE reason IS NOT NULL
