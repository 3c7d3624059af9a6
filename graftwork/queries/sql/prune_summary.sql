SELECT kind, count(*) AS dropped
FROM (SELECT 'fix' AS kind FROM prune_matches UNION ALL SELECT kind FROM drop_orphan_names)
GROUP BY kind
