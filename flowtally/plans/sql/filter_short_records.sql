-- Log lines with at least five fields once trailing empty fields are dropped.
SELECT source_file, line_no, value FROM flow_lines
WHERE len(string_split(rtrim(value, chr(9)), chr(9))) >= 5
