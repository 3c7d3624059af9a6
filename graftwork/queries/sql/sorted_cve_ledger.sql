SELECT id, row_number() OVER (ORDER BY kver NULLS FIRST, branch, id) AS row_no, potential, branch,
       kver, left(sha, 12) AS sha, left(fixed_by, 12) AS fixed_by, ref, created, updated
FROM cve_fixes LEFT JOIN cve_branches USING (branch)
