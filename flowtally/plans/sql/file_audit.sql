-- Lines read, kept and dropped, phones and traffic per collected file.
WITH l AS (SELECT source_file, string_split(rtrim(value, chr(9)), chr(9)) AS f FROM flow_lines),
k AS (SELECT source_file, len(f) >= 5 AS kept,
             CASE WHEN len(f) >= 5 THEN f[2] END AS phone,
             CASE WHEN len(f) >= 5 THEN CAST(f[len(f) - 2] AS BIGINT) END AS up_flow,
             CASE WHEN len(f) >= 5 THEN CAST(f[len(f) - 1] AS BIGINT) END AS down_flow FROM l)
SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE kept) AS kept, count(*) FILTER (WHERE NOT kept) AS dropped,
       count(DISTINCT phone) AS phones, CAST(coalesce(sum(up_flow), 0) AS BIGINT) AS up_flow,
       CAST(coalesce(sum(down_flow), 0) AS BIGINT) AS down_flow
FROM k GROUP BY source_file
