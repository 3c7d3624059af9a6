SELECT branch, b.kver AS recorded_kver, t.kver AS tree_kver,
       (SELECT count(*) FROM cve_fixes c WHERE c.branch = b.branch AND fixed_by IS NULL)
           AS open_items
FROM cve_branches b LEFT JOIN branch_versions t USING (branch)
WHERE b.kver IS DISTINCT FROM t.kver
