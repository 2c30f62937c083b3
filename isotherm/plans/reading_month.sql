SELECT file_rank, line_pos, station_id, date_raw, substr(date_raw, 5, 2) AS month
FROM readings
