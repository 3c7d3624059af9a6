SELECT f.id AS fix_id, c.id AS item_id, f.branch, f.sha, subsys, ref, potential,
       fixed_by IS NULL AS item_open
FROM pending_fixes f JOIN cve_fixes c USING (branch)
WHERE starts_with(f.sha, c.sha) OR starts_with(c.sha, f.sha)
