WITH cases AS (
    SELECT branch, sha, path = 'blacklist.conf' AS label
    FROM settled_commits FULL JOIN pending_fixes USING (branch, sha)
)
SELECT branch, sha,
       CASE WHEN label IS NULL THEN 'unlabelled'
            WHEN right(sha, 1) < '4' THEN 'test'
            ELSE 'train' END AS split,
       label
FROM cases JOIN hash_prefixes ON prefix = sha AND matches = 1
