SELECT branch, line_no, path, left(line, 12) AS sha
FROM tree_lines
WHERE repo = 'source' AND path = 'blacklist.conf' AND regexp_matches(line, '^[0-9a-f]{12}')
