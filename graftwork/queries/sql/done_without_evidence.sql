SELECT id, subsys, branch, sha, updated,
       EXISTS (
           SELECT 1
           FROM tree_lines t
           WHERE repo = 'source' AND t.branch = f.branch
             AND regexp_matches(line, '[0-9A-Fa-f]{12}') AND contains(lower(line), f.sha)
       ) AS mentioned
FROM prune_fix_ledger f
WHERE done
