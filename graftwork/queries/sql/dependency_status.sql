SELECT id, branch, dep,
       EXISTS (
           SELECT 1 FROM fixes f WHERE f.branch = d.branch AND starts_with(f.sha, dep)
       ) AS tracked,
       EXISTS (
           SELECT 1
           FROM tree_lines t
           WHERE repo = 'source' AND t.branch = d.branch AND contains(line, dep)
             AND (path = 'blacklist.conf' OR starts_with(path, 'patches.distro/'))
       ) AS in_tree
FROM stable_dependencies d
WHERE dep IS NOT NULL
