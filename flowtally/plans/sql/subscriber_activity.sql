-- First and last record time and active days per phone.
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
)
SELECT phone, count(*) AS lines, epoch_ms(min(ms)) AS first_seen, epoch_ms(max(ms)) AS last_seen,
       count(DISTINCT CAST(epoch_ms(ms) AS DATE)) AS active_days
FROM t GROUP BY phone
