WITH listed AS (
    SELECT id, branch, full_sha, ref FROM cve_fixes JOIN resolve_hashes USING (sha)
)
SELECT t.branch, l.full_sha, target_sha, arg_min(anywhere.ref, anywhere.id) AS ref
FROM fix_links l
JOIN listed anywhere USING (full_sha)
JOIN patch_commit_tags t ON t.sha = left(target_sha, 12)
ANTI JOIN settled_commits s ON s.branch = t.branch AND s.sha = left(l.full_sha, 12)
ANTI JOIN listed here ON here.branch = t.branch AND here.full_sha = l.full_sha
GROUP BY t.branch, l.full_sha, target_sha
