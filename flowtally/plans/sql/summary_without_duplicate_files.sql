-- Per-phone totals counting each identical file once.
WITH c AS (SELECT source_file, list(line_no ORDER BY line_no) AS nos, list(value ORDER BY line_no) AS vals
           FROM flow_lines GROUP BY source_file),
keep AS (SELECT source_file FROM c QUALIFY source_file = min(source_file) OVER (PARTITION BY nos, vals)),
r AS (
  SELECT f[2] AS phone, CAST(f[len(f) - 2] AS BIGINT) AS up_flow, CAST(f[len(f) - 1] AS BIGINT) AS down_flow
  FROM (SELECT string_split(rtrim(value, chr(9)), chr(9)) AS f FROM flow_lines WHERE source_file IN (SELECT source_file FROM keep))
  WHERE len(f) >= 5)
SELECT phone, CAST(sum(up_flow) AS BIGINT) AS up_flow, CAST(sum(down_flow) AS BIGINT) AS down_flow,
       CAST(sum(up_flow) + sum(down_flow) AS BIGINT) AS total_flow FROM r GROUP BY phone
