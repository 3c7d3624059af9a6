WITH first_versions AS (
    SELECT full_sha, min(parts.major::INTEGER * 100 + parts.minor::INTEGER) AS first_kver
    FROM (
        SELECT full_sha,
               regexp_extract(tag, '^v([0-9]{1,3})\.([0-9]{1,2})', ['major', 'minor']) AS parts
        FROM tag_contents
    )
    WHERE parts.major <> ''
    GROUP BY full_sha
), targets AS (
    SELECT id, bool_or(coalesce(first_kver <= kver, false) OR t.sha IS NOT NULL) AS affected
    FROM resolved_pending p
    JOIN branch_versions USING (branch)
    JOIN fix_links USING (full_sha)
    LEFT JOIN first_versions v ON v.full_sha = target_sha
    LEFT JOIN patch_commit_tags t ON t.branch = p.branch AND t.sha = left(target_sha, 12)
    GROUP BY id
)
SELECT id, branch, kver, first_kver AS fix_kver,
       CASE WHEN status <> 'ok' THEN 'unresolved'
            WHEN kver IS NULL THEN 'no_version'
            WHEN first_kver <= kver THEN 'in_base'
            WHEN affected IS NULL THEN 'no_target'
            WHEN affected THEN 'affected'
            ELSE 'not_affected' END AS verdict
FROM pending_fixes
JOIN resolve_hashes USING (sha)
LEFT JOIN branch_versions USING (branch)
LEFT JOIN first_versions USING (full_sha)
LEFT JOIN targets USING (id)
