SELECT branch, path, line_no, regexp_extract(line, '^Git-commit:[\t-\r ]+([0-9a-f]{12})', 1) AS sha
FROM tree_lines
WHERE repo = 'source' AND starts_with(path, 'patches.') AND sha <> ''
