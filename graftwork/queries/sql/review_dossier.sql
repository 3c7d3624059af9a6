WITH judged AS (
    SELECT p.id, p.subsys, p.branch, p.sha, r.full_sha, p.via, s.entry,
           CASE WHEN r.full_sha IS NULL THEN 'unresolved'
                WHEN s.entry IS NOT NULL THEN 'blacklist'
                ELSE 'review' END AS verdict
    FROM pending_fixes p
    JOIN resolve_hashes r USING (sha)
    LEFT JOIN blacklist_suggestions s USING (id)
), labels AS (
    SELECT id, list(label ORDER BY row_no) AS configs
    FROM config_impact
    WHERE label IS NOT NULL
    GROUP BY id
), bugs AS (
    SELECT full_sha,
           list({'line': line, 'target': target, 'release': release} ORDER BY line_no) AS trailers
    FROM trailer_releases
    GROUP BY full_sha
)
SELECT j.id, subsys, j.branch, sha, j.full_sha, verdict, j.full_sha || ' # ' AS entry, subject,
       body, diff, release, via, coalesce(configs, []) AS configs,
       coalesce(trailers, []) AS trailers, coalesce(dep_lines, []) AS dep_lines
FROM judged j
JOIN commits USING (full_sha)
JOIN containing_release USING (full_sha)
LEFT JOIN bugs USING (full_sha)
LEFT JOIN labels USING (id)
LEFT JOIN stable_dependencies USING (id)
WHERE verdict = 'review'
UNION ALL
SELECT id, subsys, branch, sha, full_sha, verdict, entry, NULL, NULL, NULL, NULL, NULL, [], [], []
FROM judged
WHERE verdict <> 'review'
