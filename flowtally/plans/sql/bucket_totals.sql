-- Phones and traffic of every prefix bucket, all four buckets.
WITH r AS (
  SELECT source_file, line_no, f, f[2] AS phone,
         CAST(f[len(f) - 2] AS BIGINT) AS up_flow,
         CAST(f[len(f) - 1] AS BIGINT) AS down_flow
  FROM (SELECT *, string_split(rtrim(value, chr(9)), chr(9)) AS f FROM flow_lines)
  WHERE len(f) >= 5
),
s AS (
  SELECT phone, CAST(sum(up_flow) AS BIGINT) AS up_flow, CAST(sum(down_flow) AS BIGINT) AS down_flow,
         CAST(sum(up_flow) + sum(down_flow) AS BIGINT) AS total_flow
  FROM r GROUP BY phone
),
b AS (SELECT CASE WHEN CAST(substr(phone, 1, 3) AS INTEGER) BETWEEN 130 AND 139 THEN 0
            WHEN CAST(substr(phone, 1, 3) AS INTEGER) BETWEEN 150 AND 159 THEN 1
            WHEN CAST(substr(phone, 1, 3) AS INTEGER) BETWEEN 180 AND 189 THEN 2 ELSE 3 END AS bucket, count(*) AS phones, sum(up_flow) AS up_flow, sum(down_flow) AS down_flow, sum(total_flow) AS total_flow FROM s GROUP BY 1)
SELECT CAST(g.bucket AS INTEGER) AS bucket, CAST(coalesce(phones, 0) AS BIGINT) AS phones, CAST(coalesce(up_flow, 0) AS BIGINT) AS up_flow,
       CAST(coalesce(down_flow, 0) AS BIGINT) AS down_flow, CAST(coalesce(total_flow, 0) AS BIGINT) AS total_flow
FROM range(4) g(bucket) LEFT JOIN b ON b.bucket = g.bucket
