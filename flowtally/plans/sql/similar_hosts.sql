-- Pairs of hosts of which at least half of all visitors visit both, compared in full.
WITH v AS (
  SELECT DISTINCT lower(f[5]) AS host, f[2] AS phone
  FROM (SELECT string_split(rtrim(value, chr(9)), chr(9)) AS f FROM flow_lines) WHERE len(f) = 11 AND f[5] <> ''
),
n AS (SELECT host, count(*) AS n FROM v GROUP BY 1 HAVING count(*) > 1),
s AS (
  SELECT a.host, b.host AS similar_host, count(*) AS shared FROM v a JOIN v b ON a.phone = b.phone AND a.host < b.host GROUP BY ALL
)
SELECT s.host, similar_host, shared AS shared_phones, shared / (a.n + b.n - shared) AS similarity
FROM s JOIN n a ON a.host = s.host JOIN n b ON b.host = similar_host WHERE shared / (a.n + b.n - shared) >= 0.5
