SELECT subsys, branch, count(*) AS todo, row_number() OVER (ORDER BY subsys, branch) AS row_no
FROM load_fix_reports
WHERE NOT done
GROUP BY subsys, branch
