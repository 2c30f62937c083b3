WITH unknown AS (
  SELECT station_id, count(*) AS n_rows FROM readings
  WHERE station_id NOT IN (SELECT station_id FROM stations) GROUP BY station_id
),
pairs AS (
  SELECT u.station_id, c.station_id AS suggested_id, u.n_rows,
         levenshtein(ltrim(u.station_id, '0'), ltrim(c.station_id, '0')) AS distance
  FROM unknown AS u, (SELECT DISTINCT station_id FROM stations) AS c
)
SELECT station_id, suggested_id, CAST(distance AS INTEGER) AS distance, n_rows
FROM pairs WHERE distance <= 1
QUALIFY distance = min(distance) OVER (PARTITION BY station_id)
