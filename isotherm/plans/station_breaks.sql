-- Numbers follow the double literal grammar (decimal with optional exponent and
-- d/f suffix, NaN, Infinity); hexadecimal literals are left out here.
WITH parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(temp_raw, '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*')
              THEN CAST(regexp_replace(regexp_replace(temp_raw, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END AS temp,
         CASE WHEN regexp_full_match(count_raw, '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*')
              THEN CAST(regexp_replace(regexp_replace(count_raw, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END AS obs_count
  FROM readings
),
real_readings AS (
  SELECT * FROM parsed
  WHERE isfinite(temp) AND isfinite(obs_count) AND temp <> 9999.9 AND obs_count > 0
),
dates AS (
  SELECT station_id, date_raw, sum(temp * obs_count) / sum(obs_count) AS mean
  FROM real_readings
  WHERE regexp_full_match(date_raw, '[0-9]{8}') AND try_strptime(date_raw, '%Y%m%d') IS NOT NULL
  GROUP BY ALL
),
series AS (
  SELECT station_id, date_raw, mean - avg(mean) OVER (PARTITION BY station_id, substr(date_raw, 5, 2)) AS v FROM dates
),
long_series AS (
  SELECT station_id, count(*) AS n, avg(v) AS centre, stddev_samp(v) AS deviation
  FROM series GROUP BY station_id HAVING count(*) >= 24 AND max(abs(v)) > 1e-6
),
split AS (
  SELECT s.station_id, s.date_raw, l.n, l.centre, l.deviation,
         row_number() OVER up - 1 AS k,
         sum(s.v) OVER up - s.v AS sum_before,
         sum(s.v) OVER (PARTITION BY s.station_id) AS total
  FROM series AS s JOIN long_series AS l USING (station_id)
  WINDOW up AS (PARTITION BY s.station_id ORDER BY s.date_raw)
),
scored AS (
  SELECT *, k * pow((sum_before / k - centre) / deviation, 2) + (n - k) * pow(((total - sum_before) / (n - k) - centre) / deviation, 2) AS score,
         (total - sum_before) / (n - k) - sum_before / k AS shift
  FROM split WHERE k > 0
),
best AS (SELECT *, max(score) OVER (PARTITION BY station_id) AS top FROM scored)
SELECT station_id, min(date_raw) AS break_date, arg_min(score, date_raw) AS score, arg_min(shift, date_raw) AS shift, any_value(n) AS n_dates
FROM best WHERE score >= top * (1 - 1e-9) GROUP BY station_id
