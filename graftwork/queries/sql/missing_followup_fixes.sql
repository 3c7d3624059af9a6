SELECT DISTINCT t.branch, l.full_sha, target_sha, subject
FROM fix_links l
JOIN commits USING (full_sha)
JOIN patch_commit_tags t ON t.sha = left(target_sha, 12)
ANTI JOIN settled_commits s ON s.branch = t.branch AND s.sha = left(l.full_sha, 12)
ANTI JOIN fixes f ON f.branch = t.branch AND f.sha = left(l.full_sha, 12)
