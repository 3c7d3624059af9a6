SELECT DISTINCT id, branch, unnest(files) AS path
FROM resolved_pending JOIN commits USING (full_sha)
