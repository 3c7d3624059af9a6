SELECT id, branch, full_sha, dep_lines, dep
FROM resolved_pending JOIN series_dependencies USING (full_sha)
WHERE ends_with(via, 'Stable-' || version)
