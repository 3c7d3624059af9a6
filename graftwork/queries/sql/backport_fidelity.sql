WITH changes AS (
    SELECT branch, owner, [path, line] AS change FROM hunk_lines WHERE line[1] IN ('+', '-')
), backports AS (
    SELECT t.branch, sha, count(DISTINCT t.path) AS patches, list_distinct(list(change)) AS ours
    FROM patch_commit_tags t LEFT JOIN changes c ON c.branch = t.branch AND owner = t.path
    GROUP BY t.branch, sha
), originals AS (
    SELECT full_sha, list_distinct(list(change)) AS theirs
    FROM commits LEFT JOIN changes ON owner = full_sha
    WHERE diff IS NOT NULL
    GROUP BY full_sha
), compared AS (
    SELECT *, CASE WHEN theirs IS NOT NULL THEN len(list_distinct(ours || theirs)) END AS either
    FROM backports
    LEFT JOIN hash_prefixes ON prefix = sha
    LEFT JOIN originals ON full_sha = resolved
)
SELECT branch, sha, patches, either - len(ours) AS missing, either - len(theirs) AS extra,
       CASE WHEN resolved IS NULL THEN 'unresolved'
            WHEN theirs IS NULL THEN 'no_diff'
            WHEN missing = 0 AND extra = 0 THEN 'identical'
            WHEN missing = 0 THEN 'extended'
            WHEN extra = 0 THEN 'partial'
            ELSE 'altered' END AS verdict
FROM compared
