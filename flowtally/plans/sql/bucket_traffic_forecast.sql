-- Per bucket and hour of day, the average traffic over all days, each weighted by its
-- lines (missing hours as zero), forecast for the following day.
WITH r AS (
  SELECT cut, f[2] AS phone, CAST(f[len(f) - 2] AS BIGINT) + CAST(f[len(f) - 1] AS BIGINT) AS flow,
         CASE WHEN regexp_full_match(regexp_replace(f[1], '^\x{FEFF}', ''), '[0-9]{13}')
              THEN CAST(regexp_replace(f[1], '^\x{FEFF}', '') AS BIGINT) END AS ms
  FROM (SELECT try_strptime(nullif(regexp_extract(source_file, 'log_([0-9]{14})', 1), ''), '%Y%m%d%H%M%S') AS cut, string_split(rtrim(value, chr(9)), chr(9)) AS f FROM flow_lines) WHERE len(f) >= 5
), h AS (
  SELECT CASE WHEN CAST(substr(phone, 1, 3) AS INTEGER) BETWEEN 130 AND 139 THEN 0
              WHEN CAST(substr(phone, 1, 3) AS INTEGER) BETWEEN 150 AND 159 THEN 1
              WHEN CAST(substr(phone, 1, 3) AS INTEGER) BETWEEN 180 AND 189 THEN 2 ELSE 3 END AS bucket,
         CAST(epoch_ms(ms) AS DATE) AS day, CAST(hour(epoch_ms(ms)) AS INTEGER) AS hour_of_day, sum(flow) AS flow, count(*) AS lines
  FROM r WHERE epoch_ms(ms) <= cut GROUP BY 1, 2, 3
), days AS (
  SELECT day, sum(lines) AS lines, sum(lines) >= 0.1 * max(sum(lines)) OVER () AS usual FROM h GROUP BY day
), last AS (SELECT max(day) AS d FROM days),
g AS (
  SELECT b.bucket, days.day, hh.hour_of_day, days.lines, days.usual
  FROM range(4) b(bucket), range(24) hh(hour_of_day), days
), f AS (
  SELECT g.bucket, g.hour_of_day, coalesce(h.flow, 0) AS flow, g.lines, g.usual
  FROM g LEFT JOIN h ON h.bucket = g.bucket AND h.day = g.day AND h.hour_of_day = g.hour_of_day
)
SELECT CAST(bucket AS INTEGER) AS bucket,
       CAST((SELECT d FROM last) + INTERVAL 1 DAY AS TIMESTAMP) + to_hours(CAST(hour_of_day AS BIGINT)) AS hour,
       CAST(sum(flow * lines) / sum(lines) AS DOUBLE) AS forecast_flow,
       CAST(min(flow) FILTER (usual) AS BIGINT) AS low_flow,
       CAST(max(flow) FILTER (usual) AS BIGINT) AS high_flow, CAST(count(*) AS INTEGER) AS history_days
FROM f GROUP BY bucket, hour_of_day
