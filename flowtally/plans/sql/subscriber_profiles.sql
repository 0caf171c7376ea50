-- Each phone's traffic and the heaviest network, host, category and hour of day.
WITH t AS (
  SELECT f, f[2] AS phone, CAST(f[9] AS BIGINT) AS up_flow, CAST(f[10] AS BIGINT) AS down_flow,
         CASE WHEN contains(f[3], ':') THEN substr(f[3], strpos(f[3], ':') + 1) END AS network,
         nullif(lower(f[5]), '') AS host, nullif(f[6], '') AS category,
         CASE WHEN regexp_full_match(regexp_replace(f[1], '^\x{FEFF}', ''), '[0-9]{13}')
            THEN CAST(regexp_replace(f[1], '^\x{FEFF}', '') AS BIGINT) END AS ms
  FROM (SELECT *, string_split(rtrim(value, chr(9)), chr(9)) AS f FROM flow_lines) WHERE len(f) = 11
),
sums AS (
  SELECT phone, kind, value, sum(up_flow + down_flow) AS flow
  FROM (
    SELECT *, unnest(['network', 'host', 'category', 'hour']) AS kind,
           unnest([nullif(network, ''), host, category, printf('%02d', ms // 3600000 % 24)]) AS value
    FROM t
  )
  WHERE value IS NOT NULL GROUP BY ALL
),
best AS (
  SELECT phone, kind, value FROM sums
  QUALIFY row_number() OVER (PARTITION BY phone, kind ORDER BY flow DESC, value) = 1
)
SELECT phone, CAST(sum(up_flow + down_flow) AS BIGINT) AS total_flow,
       (SELECT value FROM best b WHERE b.phone = t.phone AND kind = 'network') AS top_network,
       (SELECT value FROM best b WHERE b.phone = t.phone AND kind = 'host') AS top_host,
       (SELECT value FROM best b WHERE b.phone = t.phone AND kind = 'category') AS top_category,
       (SELECT CAST(value AS INT) FROM best b WHERE b.phone = t.phone AND kind = 'hour') AS top_hour
FROM t GROUP BY phone
