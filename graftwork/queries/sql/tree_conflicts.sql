SELECT branch, sha, list_sort(list(DISTINCT t.path)) AS paths, count(b.path) > 0 AS blacklisted
FROM patch_commit_tags t LEFT JOIN blacklist_entries b USING (branch, sha)
GROUP BY branch, sha
HAVING count(b.path) > 0 OR count(DISTINCT t.path) > 1
