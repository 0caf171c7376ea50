-- Nearest-rank percentiles of per-phone totals.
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
k AS (SELECT total_flow, row_number() OVER (ORDER BY total_flow) AS k, count(*) OVER () AS n FROM s),
q AS (SELECT unnest([0.25, 0.5, 0.75, 0.9, 0.99, 1.0]::DECIMAL(10,4)[]) AS q)
SELECT CAST(q.q AS DOUBLE) AS q, k.total_flow FROM q JOIN k ON k.k = greatest(CAST(ceil(q.q * k.n) AS BIGINT), 1)
