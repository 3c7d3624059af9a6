SELECT sha, id AS source_id, left(fixed_by, 12) || ' (' || branch || ')' AS cand_fix
FROM cve_fixes LEFT JOIN cve_branches USING (branch)
WHERE fixed_by IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sha ORDER BY kver NULLS FIRST, id) = 1
