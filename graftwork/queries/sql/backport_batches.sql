WITH RECURSIVE links AS (
    SELECT DISTINCT a.id, b.id AS other
    FROM pending_touches a JOIN pending_touches b USING (branch, path)
), reached AS (
    SELECT id AS origin, id FROM resolved_pending
    UNION
    SELECT origin, other FROM reached JOIN links USING (id) WHERE other > origin
)
SELECT id, branch, min(origin) AS batch_id, count(*) OVER (PARTITION BY min(origin)) AS batch_size
FROM reached JOIN resolved_pending USING (id)
GROUP BY id, branch
