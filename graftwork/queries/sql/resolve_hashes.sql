SELECT sha, coalesce(h.matches, 0) AS matches,
       CASE coalesce(h.matches, 0) WHEN 0 THEN 'unknown' WHEN 1 THEN 'ok' ELSE 'ambiguous' END
           AS status,
       resolved AS full_sha
FROM (SELECT sha FROM fixes UNION SELECT sha FROM cve_fixes)
LEFT JOIN hash_prefixes h ON prefix = sha
