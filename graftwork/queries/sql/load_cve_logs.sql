WITH items AS (
    SELECT * FROM cve_fixes
    UNION ALL
    SELECT id, sha, branch, ref, potential, NULL, TIMESTAMP '2026-01-01', TIMESTAMP '2026-01-01'
    FROM added_items
)
SELECT id, sha, branch, coalesce(recorded.kver, seen.kver) AS kver, ref, potential, fixed_by,
       created, updated
FROM items
LEFT JOIN cve_branches recorded USING (branch)
LEFT JOIN (SELECT DISTINCT branch, kver FROM usable_actions) seen USING (branch)
