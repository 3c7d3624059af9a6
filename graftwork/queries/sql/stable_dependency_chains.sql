WITH RECURSIVE steps AS (
    SELECT version, full_sha, dep, resolved
    FROM series_dependencies LEFT JOIN hash_prefixes ON prefix = dep
    WHERE dep IS NOT NULL
), walks AS (
    SELECT id, version, [full_sha] AS visited, dep AS last_dep, resolved AS last_sha
    FROM resolved_pending JOIN steps USING (full_sha)
    WHERE ends_with(via, 'Stable-' || version)
    UNION ALL
    SELECT id, w.version, list_append(visited, last_sha), dep, resolved
    FROM walks w JOIN steps s ON s.version = w.version AND s.full_sha = last_sha
    WHERE NOT list_contains(visited, last_sha)
)
SELECT id, len(visited)::INTEGER AS hops, last_dep, last_sha,
       CASE WHEN last_sha IS NULL THEN 'unresolved'
            WHEN list_contains(visited, last_sha) THEN 'cycle'
            ELSE 'end' END AS outcome
FROM walks
QUALIFY row_number() OVER (PARTITION BY id ORDER BY len(visited) DESC) = 1
