-- Files identical to another file, grouped by content.
WITH c AS (SELECT source_file, count(*) AS lines, list(line_no ORDER BY line_no) AS nos,
                  list(value ORDER BY line_no) AS vals FROM flow_lines GROUP BY source_file),
g AS (SELECT source_file, lines, min(source_file) OVER (PARTITION BY lines, nos, vals) AS same_as,
             count(*) OVER (PARTITION BY lines, nos, vals) AS group_files FROM c)
SELECT source_file, same_as, group_files, lines FROM g WHERE group_files >= 2
