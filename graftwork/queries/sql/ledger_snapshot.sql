SELECT 'fix' AS ledger, id, sha, branch, subsys, via, done, NULL AS ref, NULL AS potential,
       NULL AS fixed_by, created, updated
FROM fixes
UNION ALL
SELECT 'cve', id, sha, branch, NULL, NULL, NULL, ref, potential, fixed_by, created, updated
FROM cve_fixes
