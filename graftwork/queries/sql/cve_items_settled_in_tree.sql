SELECT id, c.branch, ref, c.sha,
       CASE path WHEN 'blacklist.conf' THEN 'blacklisted' ELSE 'carried' END AS evidence, path
FROM cve_fixes c JOIN settled_commits s ON s.branch = c.branch AND s.sha = left(c.sha, 12)
WHERE fixed_by IS NULL
