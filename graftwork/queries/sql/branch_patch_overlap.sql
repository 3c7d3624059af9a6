WITH hash_sets AS (
    SELECT branch, carried, coalesce(refused, []) AS refused
    FROM (SELECT branch, list(DISTINCT sha) AS carried FROM patch_commit_tags GROUP BY branch)
    LEFT JOIN (SELECT branch, list(DISTINCT sha) AS refused FROM blacklist_entries GROUP BY branch)
        USING (branch)
)
SELECT a.branch AS branch_a, b.branch AS branch_b,
       len(list_intersect(a.carried, b.carried)) AS shared,
       len(a.carried) - shared AS only_a, len(b.carried) - shared AS only_b,
       shared / (shared + only_a + only_b) AS jaccard,
       len(list_distinct(
           list_intersect(a.carried, b.refused) || list_intersect(b.carried, a.refused)
       )) AS disputed
FROM hash_sets a JOIN hash_sets b ON a.branch < b.branch
