SELECT id, h.key_id AS sha_id, r.key_id AS ref_id, potential::INTEGER AS potential,
       f.key_id AS fixed_by_id, b.key_id AS branch_id, created, updated
FROM cve_fixes
JOIN known_keys h ON h.kind = 'upstream_sha' AND h.name = sha
JOIN known_keys r ON r.kind = 'ref' AND r.name = ref
JOIN known_keys b ON b.kind = 'cve_branch' AND b.name = branch
LEFT JOIN known_keys f ON f.kind = 'local_sha' AND f.name = fixed_by
