-- The most phones online at once, per access network and day, counted at each arrival.
WITH t AS (
  SELECT f, f[2] AS phone, CAST(f[9] AS BIGINT) AS up_flow, CAST(f[10] AS BIGINT) AS down_flow,
         CASE WHEN contains(f[3], ':') THEN substr(f[3], strpos(f[3], ':') + 1) END AS network,
         nullif(lower(f[5]), '') AS host, nullif(f[6], '') AS category,
         CASE WHEN regexp_full_match(regexp_replace(f[1], '^\x{FEFF}', ''), '[0-9]{13}')
            THEN CAST(regexp_replace(f[1], '^\x{FEFF}', '') AS BIGINT) END AS ms
  FROM (SELECT *, string_split(rtrim(value, chr(9)), chr(9)) AS f FROM flow_lines) WHERE len(f) = 11
),
seen AS (SELECT DISTINCT network, phone, ms FROM t WHERE ms IS NOT NULL),
marked AS (
  SELECT *, coalesce(ms - lag(ms) OVER w > 1800000, true) AS starts FROM seen WINDOW w AS (PARTITION BY network, phone ORDER BY ms)
),
numbered AS (
  SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY network, phone ORDER BY ms) AS session FROM marked
),
online AS (SELECT network, phone, min(ms) AS a, max(ms) AS b FROM numbered GROUP BY network, phone, session),
parts AS (
  SELECT network, phone, day, greatest(a, day * 86400000) AS a, least(b, day * 86400000 + 86399999) AS b
  FROM (SELECT *, unnest(range(a // 86400000, b // 86400000 + 1)) AS day FROM online)
),
moments AS (SELECT DISTINCT network, day, a AS ms FROM parts),
counts AS (
  SELECT m.network, m.day, ms, count(*) AS phones FROM moments m
  JOIN parts p ON p.network IS NOT DISTINCT FROM m.network AND p.day = m.day AND ms BETWEEN a AND b GROUP BY ALL
)
SELECT network, CAST(epoch_ms(day * 86400000) AS DATE) AS day, phones, epoch_ms(ms) AS peak_time FROM counts
QUALIFY row_number() OVER (PARTITION BY network, day ORDER BY phones DESC, ms) = 1
