SELECT 'fix' AS ledger, branch, created,
       CASE WHEN done THEN greatest(created, updated) END AS closing
FROM fixes
UNION ALL
SELECT 'cve', branch, created, CASE WHEN fixed_by IS NOT NULL THEN greatest(created, updated) END
FROM cve_fixes
