WITH catalog AS (
  SELECT line_no, split_part(line, chr(9), 1) AS key FROM station_lines
), catalog_fields AS (
  SELECT line_no, key, string_split(regexp_replace(key, ',+$', ''), ',') AS fld FROM catalog
), file_stations AS (
  SELECT line_no, replace(fld[1], '"', '') AS station_id, replace(fld[2], '"', '') AS wban,
         replace(fld[4], '"', '') AS country, replace(fld[5], '"', '') AS state
  FROM catalog_fields
  WHERE strpos(key, 'USAF') = 0 AND len(fld) >= 5
)
SELECT line_no, station_id, wban, country, state FROM file_stations
