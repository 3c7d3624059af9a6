SELECT * FROM fixes
UNION ALL
SELECT id, sha, branch, subsys, via, false, TIMESTAMP '2026-01-01', TIMESTAMP '2026-01-01'
FROM added_fixes
