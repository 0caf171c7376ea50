-- Traffic by day, access network and category, with all subtotals.
WITH t AS (
  SELECT f, f[2] AS phone, CAST(f[9] AS BIGINT) AS up_flow, CAST(f[10] AS BIGINT) AS down_flow,
         CASE WHEN contains(f[3], ':') THEN substr(f[3], strpos(f[3], ':') + 1) END AS network,
         nullif(lower(f[5]), '') AS host, nullif(f[6], '') AS category,
         CASE WHEN regexp_full_match(regexp_replace(f[1], '^\x{FEFF}', ''), '[0-9]{13}')
            THEN CAST(regexp_replace(f[1], '^\x{FEFF}', '') AS BIGINT) END AS ms
  FROM (SELECT *, string_split(rtrim(value, chr(9)), chr(9)) AS f FROM flow_lines) WHERE len(f) = 11
),
d AS (SELECT *, CAST(epoch_ms(ms) AS DATE) AS day FROM t)
SELECT grouping(day) = 0 AS by_day, grouping(network) = 0 AS by_network, grouping(category) = 0 AS by_category,
       day, network, category, count(*) AS lines, count(DISTINCT phone) AS phones,
       CAST(sum(up_flow) AS BIGINT) AS up_flow, CAST(sum(down_flow) AS BIGINT) AS down_flow
FROM d GROUP BY CUBE (day, network, category)
