-- Phones whose summed download is zero.
WITH r AS (
  SELECT source_file, line_no, f, f[2] AS phone,
         CAST(f[len(f) - 2] AS BIGINT) AS up_flow,
         CAST(f[len(f) - 1] AS BIGINT) AS down_flow
  FROM (SELECT *, string_split(rtrim(value, chr(9)), chr(9)) AS f FROM flow_lines)
  WHERE len(f) >= 5
)
SELECT phone, CAST(sum(up_flow) AS BIGINT) AS up_flow, count(*) AS lines FROM r
GROUP BY phone HAVING sum(down_flow) = 0
