-- Running share of all traffic down the ranking.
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
SELECT row_number() OVER w AS position, phone, total_flow,
       CAST(sum(total_flow) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_flow,
       CASE WHEN sum(total_flow) OVER () <> 0 THEN
         CAST(sum(total_flow) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / CAST(sum(total_flow) OVER () AS DOUBLE) END AS cumulative_share
FROM s WINDOW w AS (ORDER BY total_flow DESC, phone)
