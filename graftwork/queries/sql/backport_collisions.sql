WITH hunks AS (
    SELECT DISTINCT * EXCLUDE (line) FROM hunk_lines
)
SELECT id, f.branch, count(DISTINCT c.header_line) AS hunks,
       count(DISTINCT c.header_line) FILTER (p.owner IS NOT NULL) AS colliding,
       min(p.owner) AS patch_path
FROM resolved_pending f
JOIN commits USING (full_sha)
LEFT JOIN hunks c ON c.owner = full_sha
LEFT JOIN hunks p ON p.branch = f.branch AND p.path = c.path
    AND p.new_start < c.old_start + greatest(c.old_count, 1)
    AND c.old_start < p.new_start + greatest(p.new_count, 1)
WHERE diff IS NOT NULL AND id NOT IN (SELECT id FROM prune_matches)
GROUP BY id, f.branch
