-- Kept lines stamped more than an hour before their file was cut.
WITH r AS (
  SELECT source_file, line_no, f, f[2] AS phone,
         CAST(f[len(f) - 2] AS BIGINT) AS up_flow,
         CAST(f[len(f) - 1] AS BIGINT) AS down_flow
  FROM (SELECT *, string_split(rtrim(value, chr(9)), chr(9)) AS f FROM flow_lines)
  WHERE len(f) >= 5
),
t AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(f[1], '^\x{FEFF}', ''), '[0-9]{13}')
                 THEN CAST(regexp_replace(f[1], '^\x{FEFF}', '') AS BIGINT) END AS ms
  FROM r
),
x AS (SELECT source_file, line_no, phone, epoch_ms(ms) AS record_time,
             try_strptime(regexp_extract(source_file, 'log_([0-9]{14})', 1), '%Y%m%d%H%M%S') AS file_time
      FROM t WHERE ms IS NOT NULL)
SELECT source_file, line_no, phone, record_time, file_time,
       CAST(floor((epoch_us(file_time) - epoch_us(record_time)) / 1000000) AS BIGINT) AS lag_seconds
FROM x WHERE file_time IS NOT NULL AND (epoch_us(file_time) - epoch_us(record_time)) > 3600000000
