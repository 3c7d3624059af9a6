SELECT subsys, branch, count(*) AS todo, row_number() OVER (ORDER BY subsys, branch) AS row_no
FROM pending_fixes
GROUP BY subsys, branch
