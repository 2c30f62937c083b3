SELECT row_number() OVER (ORDER BY station_id, date_raw, file_rank, line_pos) AS seq, *
FROM (SELECT DISTINCT station_id, wban, date_raw, temp_raw, count_raw, rest_raw, file_rank, line_pos FROM readings) AS kept
