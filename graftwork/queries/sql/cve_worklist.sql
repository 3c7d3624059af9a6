SELECT id, row_number() OVER (ORDER BY kver NULLS FIRST, branch, id) AS row_no, potential, branch,
       kver, (kver // 100) || '.' || (kver % 100) AS version, ref, left(sha, 12) AS sha, cand_fix
FROM cve_fixes LEFT JOIN cve_branches USING (branch) LEFT JOIN cve_candidate_fixes USING (sha)
WHERE fixed_by IS NULL
