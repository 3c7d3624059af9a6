SELECT branch, path, line_no, line
FROM tree_lines
WHERE repo = 'source'
  AND (starts_with(path, 'patches.') OR path = 'blacklist.conf')
  AND regexp_matches(line, 'use-after-free|double free|^[0-9a-f]{12,40} # not built')
