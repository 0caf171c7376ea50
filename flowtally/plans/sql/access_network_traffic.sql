-- Traffic per access network name.
WITH u AS (
  SELECT f, f[2] AS phone, CAST(f[9] AS BIGINT) AS up_flow, CAST(f[10] AS BIGINT) AS down_flow
  FROM (SELECT string_split(rtrim(value, chr(9)), chr(9)) AS f FROM flow_lines) WHERE len(f) = 11
)
SELECT CASE WHEN strpos(f[3], ':') > 0 THEN substr(f[3], strpos(f[3], ':') + 1) END AS network,
       count(*) AS lines, count(DISTINCT phone) AS phones, count(DISTINCT f[3]) AS access_points,
       CAST(sum(up_flow) AS BIGINT) AS up_flow, CAST(sum(down_flow) AS BIGINT) AS down_flow
FROM u GROUP BY 1
