SELECT version, full_sha, list(line ORDER BY path, line_no) AS dep_lines,
       nullif(regexp_extract(dep_lines[1], 'Stable-dep-of:[\t-\r\x85\pZ]*([0-9a-f]+)', 1), '')
           AS dep
FROM series_files JOIN tree_lines USING (path)
WHERE repo = 'stable' AND contains(line, 'Stable-dep-of')
GROUP BY version, full_sha
