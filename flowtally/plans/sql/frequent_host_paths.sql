-- Unbroken runs of hosts within sessions that at least two phones visited, all runs enumerated.
WITH t AS (
  SELECT f[2] AS phone, lower(f[5]) AS host, regexp_replace(f[1], '^\x{FEFF}', '') AS stamp
  FROM (SELECT string_split(rtrim(value, chr(9)), chr(9)) AS f FROM flow_lines) WHERE len(f) = 11
),
seen AS (
  SELECT DISTINCT phone, host, CAST(stamp AS BIGINT) AS ms FROM t
  WHERE host <> '' AND regexp_full_match(stamp, '[0-9]{13}')
),
marked AS (
  SELECT *, coalesce(ms - lag(ms) OVER w > 1800000, true) AS starts, lag(host) OVER w AS before
  FROM seen WINDOW w AS (PARTITION BY phone ORDER BY ms, host)
),
numbered AS (
  SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY phone ORDER BY ms, host) AS session FROM marked
),
sessions AS (
  SELECT phone, session, list(host ORDER BY ms, host) AS hosts FROM numbered
  WHERE starts OR host <> before GROUP BY ALL
),
begun AS (SELECT *, unnest(range(1, len(hosts))) AS a FROM sessions),
runs AS (SELECT *, unnest(range(a + 1, len(hosts) + 1)) AS b FROM begun)
SELECT path, count(DISTINCT phone) AS phones, count(*) AS sessions
FROM (SELECT DISTINCT phone, session, array_to_string(hosts[a:b], chr(9)) AS path FROM runs)
GROUP BY path HAVING count(DISTINCT phone) >= 2
