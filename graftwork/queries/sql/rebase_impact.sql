WITH included AS (
    SELECT DISTINCT full_sha, parts.major::INTEGER * 100 + parts.minor::INTEGER AS version
    FROM (
        SELECT full_sha,
               regexp_extract(tag, '^v([0-9]{1,3})\.([0-9]{1,2})', ['major', 'minor']) AS parts
        FROM tag_contents SEMI JOIN commits USING (full_sha)
    )
    WHERE parts.major <> ''
), firsts AS (
    SELECT prefix AS sha, first_kver
    FROM hash_prefixes
    JOIN (SELECT full_sha, min(version) AS first_kver FROM included GROUP BY full_sha)
        ON full_sha = resolved
), needs AS (
    SELECT 'fix' AS kind, branch, first_kver FROM pending_fixes JOIN firsts USING (sha)
    UNION ALL
    SELECT 'item', branch, first_kver FROM cve_fixes JOIN firsts USING (sha) WHERE fixed_by IS NULL
    UNION ALL
    SELECT 'patch', branch, CASE WHEN count(first_kver) = count(*) THEN max(first_kver) END
    FROM (SELECT DISTINCT branch, path FROM tree_lines WHERE repo = 'source')
    LEFT JOIN patch_commit_tags USING (branch, path)
    LEFT JOIN firsts USING (sha)
    WHERE starts_with(path, 'patches.')
    GROUP BY branch, path
)
SELECT branch, version AS target_kver, kver,
       count(*) FILTER (kind = 'fix' AND first_kver <= version) AS fixes_settled,
       count(*) FILTER (kind = 'item' AND first_kver <= version) AS items_settled,
       count(*) FILTER (kind = 'patch' AND first_kver <= version) AS patches_dropped,
       count(*) FILTER (kind = 'patch') - patches_dropped AS patches_kept
FROM branch_versions
JOIN (SELECT DISTINCT version FROM included) ON version > kver
LEFT JOIN needs USING (branch)
GROUP BY branch, version, kver
