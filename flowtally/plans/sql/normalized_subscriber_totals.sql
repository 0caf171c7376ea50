-- Totals per subscriber after folding phone spellings.
WITH r AS (
  SELECT source_file, line_no, f, f[2] AS phone,
         CAST(f[len(f) - 2] AS BIGINT) AS up_flow,
         CAST(f[len(f) - 1] AS BIGINT) AS down_flow
  FROM (SELECT *, string_split(rtrim(value, chr(9)), chr(9)) AS f FROM flow_lines)
  WHERE len(f) >= 5
),
n AS (
  SELECT CASE WHEN replace(phone, '-', '') LIKE '+86%' THEN substr(replace(phone, '-', ''), 4)
              WHEN replace(phone, '-', '') LIKE '0086%' THEN substr(replace(phone, '-', ''), 5)
              ELSE replace(phone, '-', '') END AS subscriber, phone, up_flow, down_flow FROM r)
SELECT subscriber, count(DISTINCT phone) AS spellings, CAST(sum(up_flow) AS BIGINT) AS up_flow,
       CAST(sum(down_flow) AS BIGINT) AS down_flow, CAST(sum(up_flow) + sum(down_flow) AS BIGINT) AS total_flow
FROM n GROUP BY subscriber
