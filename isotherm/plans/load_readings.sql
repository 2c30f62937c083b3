-- Numbers follow the double literal grammar (decimal with optional exponent and
-- d/f suffix, NaN, Infinity); hexadecimal literals are left out here.
WITH split AS (
  SELECT file_rank, line_no, regexp_split_to_array(rtrim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[ \t\n\x0B\f\r]+') AS t FROM reading_lines WHERE NOT contains(line, 'STN')
),
parsed AS (
  SELECT t[1] AS station_id, t[3] AS date_raw, t[2] AS wban,
         CASE WHEN regexp_full_match(t[4], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*')
              THEN CAST(regexp_replace(regexp_replace(t[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END AS temp,
         CASE WHEN regexp_full_match(t[5], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*')
              THEN CAST(regexp_replace(regexp_replace(t[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END AS obs_count,
         file_rank, line_no
  FROM split
  WHERE len(t) >= 5 AND length(t[3]) >= 6 AND regexp_full_match(substr(t[3], 5, 2), '0[1-9]|1[0-2]')
)
SELECT * FROM parsed WHERE temp IS NOT NULL AND obs_count IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, date_raw ORDER BY file_rank DESC, line_no DESC) = 1
