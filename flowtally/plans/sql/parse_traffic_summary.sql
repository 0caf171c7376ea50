-- Phone and measures of every summary line.
WITH p AS (
  SELECT output_dir, part_file, line_no, f[1] AS phone, CAST(f[2] AS BIGINT) AS up_flow, CAST(f[3] AS BIGINT) AS down_flow
  FROM (SELECT *, string_split(rtrim(value, chr(9)), chr(9)) AS f FROM summary_lines)
)
SELECT * FROM p
