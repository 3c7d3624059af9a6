WITH involved AS (
    SELECT subsys, branch, sha, false AS is_new, id IN (SELECT id FROM first_acceptances) AS done
    FROM pending_fixes
    UNION ALL
    SELECT subsys, branch, sha, true, false FROM added_fixes
)
SELECT subsys, branch, count(*) FILTER (NOT is_new) AS todo_before,
       count(*) FILTER (done) AS closed, count(*) FILTER (is_new) AS added,
       count(path) FILTER (NOT done) AS pruned, todo_before - closed + added - pruned AS todo_after
FROM involved LEFT JOIN settled_commits USING (branch, sha)
GROUP BY subsys, branch
