WITH ledger_rows AS (
    SELECT 'fixes' AS table_name, id, sha, branch, ['sha', 'branch', 'subsys', 'via'] AS kinds,
           [sha, branch, subsys, via] AS texts
    FROM fixes
    UNION ALL
    SELECT 'cve_fixes', id, sha, branch, ['upstream_sha', 'cve_branch', 'ref', 'local_sha'],
           [sha, branch, ref, fixed_by]
    FROM cve_fixes
)
SELECT table_name, id AS row_id, 'unregistered_name' AS problem
FROM (SELECT table_name, id, unnest(kinds) AS kind, unnest(texts) AS name FROM ledger_rows)
ANTI JOIN known_keys USING (kind, name)
WHERE name IS NOT NULL
UNION
SELECT table_name, id, status || '_commit'
FROM ledger_rows JOIN resolve_hashes USING (sha)
WHERE status <> 'ok'
UNION
SELECT table_name, id, 'no_tree'
FROM ledger_rows
WHERE branch NOT IN (SELECT branch FROM tree_lines WHERE repo = 'source')
UNION
SELECT 'review_answers', seq, 'unknown_id'
FROM review_answers
WHERE fix_id NOT IN (SELECT id FROM fixes)
UNION
SELECT 'cve_resolutions', seq, 'unknown_id'
FROM cve_resolutions
WHERE item_id NOT IN (SELECT id FROM cve_fixes)
