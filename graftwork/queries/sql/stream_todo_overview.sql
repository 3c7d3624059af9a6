SELECT subsys, branch, count(accepted) AS closed, count(*) - count(accepted) AS todo
FROM pending_fixes LEFT JOIN first_acceptances USING (id)
GROUP BY subsys, branch
