SELECT id, d.branch, full_sha, d.dep,
       full_sha || ' # Stable-dep-of: ' || d.dep || ' not included' AS entry
FROM stable_dependencies d JOIN dependency_status USING (id)
WHERE NOT tracked AND NOT in_tree
