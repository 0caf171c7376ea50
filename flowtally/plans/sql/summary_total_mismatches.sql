-- Summary lines with a missing, wrong or unreadable stored total.
WITH s AS (SELECT *, string_split(rtrim(value, chr(9)), chr(9)) AS f FROM summary_lines),
n AS (SELECT *,
        CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS up,
        CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS down,
        CASE WHEN len(f) >= 4 AND regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS stored
      FROM s),
c AS (SELECT *, len(f) >= 3 AND up IS NOT NULL AND down IS NOT NULL
                AND CAST(up AS HUGEINT) + down BETWEEN -9223372036854775808 AND 9223372036854775807 AS ok FROM n),
d AS (SELECT *, CASE WHEN ok THEN up + down END AS computed FROM c)
SELECT output_dir, part_file, line_no,
       CASE WHEN NOT ok THEN 'unparsable' WHEN stored IS NULL THEN 'missing_total' ELSE 'wrong_total' END AS problem,
       CASE WHEN rtrim(value, chr(9)) <> '' THEN f[1] END AS phone,
       CASE WHEN ok THEN stored END AS stored_total, computed AS computed_total
FROM d WHERE NOT ok OR stored IS NULL OR stored <> computed
