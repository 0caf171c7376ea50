-- Phones counted by the digit count of their total.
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
)
SELECT CAST(CASE WHEN total_flow > 0 THEN length(CAST(total_flow AS VARCHAR)) ELSE 0 END AS INTEGER) AS digits,
       count(*) AS phones, CAST(sum(total_flow) AS BIGINT) AS total_flow
FROM s GROUP BY 1
