-- Traffic per site category as written.
WITH u AS (
  SELECT f, f[2] AS phone, CAST(f[9] AS BIGINT) AS up_flow, CAST(f[10] AS BIGINT) AS down_flow
  FROM (SELECT string_split(rtrim(value, chr(9)), chr(9)) AS f FROM flow_lines) WHERE len(f) = 11
)
SELECT nullif(f[6], '') AS category, count(*) AS lines, count(DISTINCT phone) AS phones,
       CAST(sum(up_flow) AS BIGINT) AS up_flow, CAST(sum(down_flow) AS BIGINT) AS down_flow
FROM u GROUP BY 1
