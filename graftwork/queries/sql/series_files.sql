-- The files that quote each commit, for every stable version through which a fix is proposed.
WITH versions AS (
    SELECT DISTINCT regexp_extract(via, 'Stable-([0-9.]+)$', 1) AS version FROM pending_fixes
), quotes AS (
    SELECT DISTINCT path, full_sha
    FROM tree_lines JOIN commits ON contains(line, full_sha)
    WHERE repo = 'stable' AND regexp_matches(line, '[0-9a-f]{40}')
)
SELECT version, path, full_sha
FROM versions JOIN quotes
    ON starts_with(path, 'queue-' || version || '/')
    OR starts_with(path, 'releases/' || version || '.')
WHERE version <> ''
