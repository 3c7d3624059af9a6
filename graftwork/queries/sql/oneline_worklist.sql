SELECT id, subsys, branch, row_number() OVER (PARTITION BY subsys, branch ORDER BY id) AS row_no,
       sha, via, status, subject
FROM pending_fixes JOIN resolve_hashes USING (sha) LEFT JOIN commits USING (full_sha)
