-- Bucket of every distinct phone.
WITH r AS (
  SELECT source_file, line_no, f, f[2] AS phone,
         CAST(f[len(f) - 2] AS BIGINT) AS up_flow,
         CAST(f[len(f) - 1] AS BIGINT) AS down_flow
  FROM (SELECT *, string_split(rtrim(value, chr(9)), chr(9)) AS f FROM flow_lines)
  WHERE len(f) >= 5
)
SELECT phone, CASE WHEN CAST(substr(phone, 1, 3) AS INTEGER) BETWEEN 130 AND 139 THEN 0
            WHEN CAST(substr(phone, 1, 3) AS INTEGER) BETWEEN 150 AND 159 THEN 1
            WHEN CAST(substr(phone, 1, 3) AS INTEGER) BETWEEN 180 AND 189 THEN 2 ELSE 3 END AS bucket FROM (SELECT DISTINCT phone FROM r)
