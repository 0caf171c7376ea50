-- Subscribers whose phone appears under two or more spellings.
WITH r AS (
  SELECT f[2] AS phone, CAST(f[len(f) - 2] AS BIGINT) + CAST(f[len(f) - 1] AS BIGINT) AS flow
  FROM (SELECT string_split(rtrim(value, chr(9)), chr(9)) AS f FROM flow_lines) WHERE len(f) >= 5
), s AS (SELECT phone, sum(flow) AS total_flow FROM r GROUP BY phone),
n AS (
  SELECT CASE WHEN replace(phone, '-', '') LIKE '+86%' THEN substr(replace(phone, '-', ''), 4)
              WHEN replace(phone, '-', '') LIKE '0086%' THEN substr(replace(phone, '-', ''), 5)
              ELSE replace(phone, '-', '') END AS subscriber, phone, total_flow FROM s)
SELECT subscriber, count(*) AS spellings, list_sort(list(phone)) AS spelling_list,
       CAST(sum(total_flow) AS BIGINT) AS total_flow
FROM n GROUP BY subscriber HAVING count(*) >= 2
