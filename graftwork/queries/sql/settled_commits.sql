SELECT DISTINCT branch, sha, path FROM blacklist_entries
UNION ALL
SELECT branch, sha, max(path)
FROM patch_commit_tags ANTI JOIN blacklist_entries USING (branch, sha)
GROUP BY branch, sha
