-- Traffic per UTC day of record and prefix bucket.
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
SELECT CAST(epoch_ms(ms) AS DATE) AS day, CASE WHEN CAST(substr(phone, 1, 3) AS INTEGER) BETWEEN 130 AND 139 THEN 0
            WHEN CAST(substr(phone, 1, 3) AS INTEGER) BETWEEN 150 AND 159 THEN 1
            WHEN CAST(substr(phone, 1, 3) AS INTEGER) BETWEEN 180 AND 189 THEN 2 ELSE 3 END AS bucket, count(*) AS lines, count(DISTINCT phone) AS phones,
       CAST(sum(up_flow) AS BIGINT) AS up_flow, CAST(sum(down_flow) AS BIGINT) AS down_flow,
       CAST(sum(up_flow) + sum(down_flow) AS BIGINT) AS total_flow
FROM t GROUP BY 1, 2
