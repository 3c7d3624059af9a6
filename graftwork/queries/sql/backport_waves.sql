-- A walk with more steps than its branch has links must have gone through a cycle.
WITH RECURSIVE needs AS (
    SELECT id, branch, l.full_sha
    FROM resolved_pending p JOIN fix_links l ON target_sha = p.full_sha
    UNION
    SELECT id, branch, resolved FROM stable_dependencies JOIN hash_prefixes ON prefix = dep
), precedes AS (
    SELECT n.id, later.id AS later_id, count(*) OVER (PARTITION BY branch) AS n_links
    FROM needs n JOIN resolved_pending later USING (branch, full_sha)
    WHERE n.id <> later.id
), walks AS (
    SELECT id, 0 AS steps, false AS endless FROM resolved_pending
    UNION
    SELECT later_id, steps + 1, steps + 1 > n_links
    FROM walks JOIN precedes USING (id)
    WHERE steps <= 2 * n_links
)
SELECT id, branch, full_sha, CASE WHEN NOT bool_or(endless) THEN max(steps) END AS wave
FROM walks JOIN resolved_pending USING (id)
GROUP BY id, branch, full_sha
