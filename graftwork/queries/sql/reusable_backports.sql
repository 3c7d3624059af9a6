SELECT id, f.branch, sha, count(DISTINCT t.branch) AS donors,
       first(t.branch ORDER BY kver, t.branch) AS donor_branch, min(kver) AS donor_kver,
       first(path ORDER BY kver, t.branch, path) AS path
FROM prune_fix_ledger f
JOIN patch_commit_tags t USING (sha)
JOIN branch_versions v ON v.branch = t.branch
WHERE NOT done AND t.branch <> f.branch
GROUP BY id, f.branch, sha
