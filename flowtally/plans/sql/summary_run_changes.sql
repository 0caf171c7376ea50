-- Each summary run compared with the run before it in its series.
WITH t AS (
  SELECT output_dir, f[1] AS phone, sum(CAST(f[2] AS BIGINT) + CAST(f[3] AS BIGINT)) AS flow
  FROM (SELECT *, string_split(rtrim(value, chr(9)), chr(9)) AS f FROM summary_lines) GROUP BY ALL
),
runs AS (
  SELECT output_dir, lag(output_dir) OVER (
    PARTITION BY regexp_replace(output_dir, 'run_[0-9]{8}', 'run_') ORDER BY output_dir) AS previous_dir
  FROM (SELECT DISTINCT output_dir FROM summary_lines) WHERE regexp_matches(output_dir, 'run_[0-9]{8}')
),
pairs AS (
  SELECT r.output_dir, previous_dir, phone FROM runs r JOIN t ON t.output_dir IN (r.output_dir, previous_dir)
  WHERE previous_dir IS NOT NULL GROUP BY ALL
)
SELECT p.output_dir, p.previous_dir, p.phone, CAST(a.flow AS BIGINT) AS previous_flow,
       CAST(b.flow AS BIGINT) AS total_flow, CAST(coalesce(b.flow, 0) - coalesce(a.flow, 0) AS BIGINT) AS change
FROM pairs p LEFT JOIN t a ON a.output_dir = p.previous_dir AND a.phone = p.phone
LEFT JOIN t b ON b.output_dir = p.output_dir AND b.phone = p.phone
