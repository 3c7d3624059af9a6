WITH RECURSIVE walks AS (
    SELECT DISTINCT full_sha, full_sha AS followup_sha, [full_sha] AS visited FROM resolved_pending
    UNION ALL
    SELECT w.full_sha, l.full_sha, list_append(visited, l.full_sha)
    FROM walks w JOIN fix_links l ON target_sha = followup_sha
    WHERE NOT list_contains(visited, l.full_sha)
)
SELECT full_sha, followup_sha, (min(len(visited)) - 1)::INTEGER AS depth
FROM walks
WHERE full_sha <> followup_sha
GROUP BY full_sha, followup_sha
