SELECT id, row_number() OVER (ORDER BY subsys, branch, id) AS row_no, done, subsys, branch, sha,
       via, created, updated
FROM fixes
