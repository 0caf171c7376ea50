-- Each phone's daily traffic scored against its own days.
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
d AS (SELECT phone, CAST(epoch_ms(ms) AS DATE) AS day, CAST(sum(up_flow) + sum(down_flow) AS BIGINT) AS daily_flow
      FROM t WHERE ms IS NOT NULL GROUP BY 1, 2)
SELECT phone, day, daily_flow, avg(daily_flow) OVER (PARTITION BY phone) AS mean,
       stddev_pop(daily_flow) OVER (PARTITION BY phone) AS stddev,
       CASE WHEN stddev_pop(daily_flow) OVER (PARTITION BY phone) <> 0 THEN
         (daily_flow - avg(daily_flow) OVER (PARTITION BY phone)) / stddev_pop(daily_flow) OVER (PARTITION BY phone) END AS zscore
FROM d
