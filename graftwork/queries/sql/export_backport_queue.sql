WITH refused AS (
    SELECT id, full_sha || ' # Stable-dep-of: ' || d.dep || ' not included' AS entry
    FROM stable_dependencies d JOIN dependency_status USING (id)
    WHERE NOT tracked AND NOT EXISTS (
        SELECT 1
        FROM tree_lines t
        WHERE repo = 'source' AND t.branch = d.branch AND contains(line, d.dep)
          AND (path = 'blacklist.conf' OR starts_with(path, 'patches.extra/'))
    )
)
SELECT id, branch,
       CASE WHEN entry IS NOT NULL THEN 'blacklist' WHEN diff <> '' THEN 'patch' ELSE 'no_diff' END
           AS action,
       CASE action WHEN 'blacklist' THEN 'blacklist.conf'
                   WHEN 'patch' THEN 'patches.extra/' || full_sha || '.patch' END AS path,
       CASE action WHEN 'blacklist' THEN entry || chr(10)
                   WHEN 'patch' THEN concat_ws(
                       chr(10), 'From: ' || author, 'Subject: ' || subject,
                       'Git-commit: ' || full_sha, 'Upstream-status: ' || release, '', body, '---',
                       diff
                   ) END AS content
FROM resolved_pending
JOIN commits USING (full_sha)
JOIN containing_release USING (full_sha)
LEFT JOIN refused USING (id)
WHERE id NOT IN (SELECT id FROM prune_matches)
