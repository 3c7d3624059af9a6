WITH items AS (
    SELECT id, sha, branch, kver, ref, potential, coalesce(resolution, l.fixed_by) AS fixed_by
    FROM load_cve_logs l LEFT JOIN last_resolutions USING (id)
), reusable AS (
    SELECT sha, left(fixed_by, 12) || ' (' || branch || ')' AS cand_fix
    FROM items
    WHERE fixed_by IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sha ORDER BY kver NULLS FIRST, id) = 1
)
SELECT id, row_number() OVER (ORDER BY kver NULLS FIRST, branch, id) AS row_no, potential, branch,
       kver, (kver // 100) || '.' || (kver % 100) AS version, ref, left(sha, 12) AS sha, cand_fix
FROM items LEFT JOIN reusable USING (sha)
WHERE fixed_by IS NULL
